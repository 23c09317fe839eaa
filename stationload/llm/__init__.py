"""Prepare text corpora for language model training: filtering, deduplication, mixing, sharding.

Each module holds one DataFrame-to-DataFrame operator; `queries` applies them to a folder of tables.
Operators that evaluate documents read only the columns they specify and ignore all others.
Operators that pass documents through preserve every input column, unless an added column of the
same name overwrites it. The rest of the library does not depend on this package.
"""
