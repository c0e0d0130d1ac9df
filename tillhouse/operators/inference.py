"""Type inference for string columns. Nothing is sampled, since one value can change the type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.names import literal, quoted
from tillhouse.functions.numbers import is_bigint, is_plain_number


def infer_types(
    df: DataFrame, columns: Sequence[str], hints: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer each column's narrowest ``data_type`` (bigint, double or string) in a single scan.

    ``hints`` override the type of columns that only look numeric, such as card numbers.
    """
    hint_literals = {name: literal(hint) for name, hint in (hints or {}).items()}
    metrics_sql = ", ".join(
        f"""struct(
            {literal(name)} AS column_name,
            string({hint_literals.get(name, "NULL")}) AS hint,
            count_if({quoted(name)} != '') AS value_count,
            count_if({is_bigint(quoted(name))}) AS bigint_count,
            count_if({is_plain_number(quoted(name))}) AS number_count)"""
        for name in columns
    )
    inferred_type_sql = """CASE value_count
        WHEN 0 THEN 'string'
        WHEN bigint_count THEN 'bigint'
        WHEN number_count THEN 'double'
        ELSE 'string' END"""
    return df.selectExpr(f"inline(array({metrics_sql}))").selectExpr(
        "column_name",
        f"coalesce(hint, {inferred_type_sql}) AS data_type",
        "value_count",
        "bigint_count",
        "number_count",
    )
