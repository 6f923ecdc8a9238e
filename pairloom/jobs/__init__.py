"""End-to-end batch jobs that read or generate a market, solve it, then verify, report and save the result.

Jobs write their tables under the given output directory and fail if it already exists.
"""
