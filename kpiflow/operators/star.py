"""Star schema of the policy file: dictionary encoding, dimensions, and the dated rejoin.

Labels are looked up exactly (case and spaces matter) in fixed dictionaries. The lookup is a
literal map inside the projection, so encoding costs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.sources.schemas import POLICY_COLUMNS

# Policy type dictionary: label -> id. Labels outside it get id 99.
POLICY_TYPE_IDS = {"Corporate Auto": 1, "Personal Auto": 2, "Special Auto": 3}
POLICY_TYPE_OTHER = 99

# Policy level dictionary: label -> id. Labels outside it get a NULL id.
POLICY_LEVEL_IDS = {
    "Corporate L3": 1,
    "Personal L3": 2,
    "Corporate L2": 3,
    "Personal L1": 4,
    "Special L2": 5,
    "Corporate L1": 6,
    "Personal L2": 7,
    "Special L1": 8,
    "Special L3": 9,
}
POLICY_LEVEL_OTHER = None

# State dictionary: label -> id. Labels outside it get id 99.
STATE_IDS = {"Washington": 1, "Arizona": 2, "Nevada": 3, "California": 4, "Oregon": 5}
STATE_OTHER = 99

# (label column, id column, dictionary, id for other labels)
DIMENSIONS = [
    ("policy_type", "policy_type_id", POLICY_TYPE_IDS, POLICY_TYPE_OTHER),
    ("policy", "policy_lvl_id", POLICY_LEVEL_IDS, POLICY_LEVEL_OTHER),
    ("state", "state_id", STATE_IDS, STATE_OTHER),
]
LABEL_COLUMNS = [d[0] for d in DIMENSIONS]
FACT_COLUMNS = [c for c in POLICY_COLUMNS if c not in LABEL_COLUMNS]


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def encode(label: Column | str, dictionary: dict, other: int | None) -> Column:
    """The dictionary id of ``label`` as int; ``other`` for any other label, NULL included."""
    c = F.col(label) if isinstance(label, str) else label
    found = F.try_element_at(_map(dictionary), c)
    if other is not None:
        found = F.coalesce(found, F.lit(other))
    return found.cast("int")


def decode(ident: Column | str, dictionary: dict) -> Column:
    """The label of a dictionary id; NULL for 99, NULL or any id outside the dictionary."""
    c = F.col(ident) if isinstance(ident, str) else ident
    return F.try_element_at(_map({v: k for k, v in dictionary.items()}), c)


def star_fact(policies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact table: the 21 non-label columns, then policy_type_id, policy_lvl_id, state_id, then the columns to ``keep``."""
    return policies.select(
        *FACT_COLUMNS, *[encode(label, d, other).alias(ident) for label, ident, d, other in DIMENSIONS], *keep
    )


def dimension(policies: DataFrame, label: str) -> DataFrame:
    """Distinct (id, label) pairs present in the data for one label column."""
    _, ident, d, other = next(x for x in DIMENSIONS if x[0] == label)
    return policies.select(encode(label, d, other).alias(ident), F.col(label)).distinct()


def invalid_label_counts(policies: DataFrame) -> DataFrame:
    """One row: for each label column, how many rows hold a label outside its dictionary."""
    return policies.agg(
        *[F.count_if(~F.coalesce(F.col(label).isin(list(d)), F.lit(False))).alias(label) for label, _, d, _ in DIMENSIONS]
    )


def require_dictionary_labels(policies: DataFrame) -> None:
    """Fail, naming the offending columns, when any label is NULL or outside its dictionary.

    One aggregate pass over the input; nothing is written before it passes.
    """
    counts = invalid_label_counts(policies).first().asDict()
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        detail = ", ".join(f"{k} ({v} rows)" for k, v in bad.items())
        raise ValueError(f"labels outside the fixed dictionaries in column(s): {detail}")


def snapshot(fact: DataFrame, run_date: str) -> DataFrame:
    """Rejoin the fact with its dimensions into one wide dated row per fact row.

    Labels come back from the ids through the fixed dictionaries (a map lookup, so rows are
    never multiplied or dropped); id 99 or NULL gives a NULL label. ``load_date`` is run_date.
    """
    return fact.select(
        *FACT_COLUMNS,
        *[decode(ident, d).alias(label) for label, ident, d, _ in DIMENSIONS],
        F.lit(str(run_date)).cast("date").alias("load_date"),
    )
