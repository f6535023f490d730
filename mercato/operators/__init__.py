"""Generic table operators: votes, keep-first deduplication, clamps, dense numbering.

They take column names, not marketplace concepts, and are bound to the schema by
``mercato.plans``.
"""

from mercato.operators.vote import modal_values
from mercato.operators.dedup import keep_first
from mercato.operators.clamp import cascade_not_before
from mercato.operators.numbering import number_rows

__all__ = ["modal_values", "keep_first", "cascade_not_before", "number_rows"]
