"""Reusable DataFrame operators. None knows the restaurant tables; keys and columns are
parameters, so each works on any table of the right shape."""

from tavola.operators.ranking import most_frequent, number_rows, rank_where, top_per_group
from tavola.operators.milestones import around_milestone
from tavola.operators.points import score_points
from tavola.operators.cleaning import clean_missing, parse_quantity
from tavola.operators.lists import apply_recipe, join_labels, resolve_id_list
from tavola.operators.periods import count_by_period
from tavola.operators.rates import condition_rates
from tavola.operators.elapsed import elapsed_between

__all__ = [
    "most_frequent", "number_rows", "rank_where", "top_per_group", "around_milestone",
    "score_points", "clean_missing", "parse_quantity", "apply_recipe", "join_labels",
    "resolve_id_list", "count_by_period", "condition_rates", "elapsed_between",
]
