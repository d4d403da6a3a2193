"""Composite keys for segments and their bins.

Segment IDs are only unique within a tilegroup, so every key includes the tilegroup. This also ensures that
a single job over many tilegroups produces the same rows as one job per tilegroup.
"""

SEGMENT = ["tilegroup", "segid"]
BIN = [*SEGMENT, "binid"]
