"""Reusable DataFrame operators: dense keys, payment rollup, group-wise selection, counts."""

from starmart.operators.counts import reconcile, row_counts
from starmart.operators.filters import keep_keyed, require, typed
from starmart.operators.keys import ensure_checkpoint_dir, with_dense_key
from starmart.operators.payments import dominant, payment_rollup
from starmart.operators.ranking import first_per_key, rank_within_groups, top_n, top_n_per_group, with_previous

__all__ = [
    "dominant",
    "ensure_checkpoint_dir",
    "first_per_key",
    "keep_keyed",
    "payment_rollup",
    "rank_within_groups",
    "reconcile",
    "require",
    "row_counts",
    "top_n",
    "top_n_per_group",
    "typed",
    "with_dense_key",
    "with_previous",
]
