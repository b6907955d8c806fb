"""Look up multiple :mod:`~tillworks.sources.keys` per message in a single join and add the results as columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_join
from tillworks.schema import Table
from tillworks.sources import keys


def explode_lookup_keys(df: DataFrame, key_exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot named SQL key expressions into ``arrival_no``, ``question`` (the lookup name) and non-null ``key``."""
    stack_args = ", ".join(f"'{name}', {key}" for name, key in key_exprs.items())
    return df.selectExpr(
        "arrival_no", f"stack({len(key_exprs)}, {stack_args}) AS (question, key)"
    ).dropna(subset="key")


def with_lookup_results(
    df: DataFrame, key_exprs: Mapping[str, str], lookup_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Add a ``has_<name>`` flag per lookup, and the maximum ``held`` of a message's matched keys as ``last_held``."""
    matches_df = skew_join(
        explode_lookup_keys(df, key_exprs), union_all(lookup_dfs), "key"
    )
    flags = {f"has_{name}": f"bool_or(question = '{name}')" for name in key_exprs}
    results_df = matches_df.groupBy("arrival_no").agg(
        F.max("held").alias("last_held"),
        *(expr(f"{flag} AS {name}") for name, flag in flags.items()),
    )
    return df.join(results_df, "arrival_no", "left").fillna(False, list(flags))


def first_missing_parent_sql(table: Table) -> str:
    """Build SQL that uses a message's lookup results to return the name of its first unmatched foreign key."""
    cases = (
        f"if({name} IS NOT NULL AND NOT has_{name}, '{name}', NULL)"
        for name in keys.foreign_keys_sql(table)
    )
    return f"coalesce({', '.join([*cases, 'string(NULL)'])})"
