"""Build the demand fact table from raw sheets, with data quality audits and statistics for both.

Demand has three layouts. A *sheet row* is wide, with one column per 15-minute slot. A *line* is
the same row with its 96 values in the `slots` array. The *fact table* has one row per slot. Joins
and shuffles run on lines, which have 96 times fewer rows, and lines are exploded last.
"""
