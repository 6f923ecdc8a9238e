"""Stop words, whose frequency in a text distinguishes prose from lists, menus and noise."""

# The most common function words of each language, in alphabetical order.
_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about all an and are as at be been but by can for from had has have he his i if in is it its not of on
        or she that the their they this to was we were which will with you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine er es für hat im in ist mit nach
        nicht sich sie sind und von war wie wird zu""",
    "es": """a al como con de del el en es la las le lo los más no o para pero por que se su sus un una y""",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas plus pour que qui se son
        sont sur un une""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
