"""Review contract checks and cleaning.

The review contract is nine columns (names are case-sensitive, extra columns
pass through):

    Id bigint, ProductId string, UserId string, ProfileName string,
    HelpfulnessNumerator int, HelpfulnessDenominator int, Score int,
    Summary string, Text string

Cleaning, row by row (nothing is deduplicated):

* ``Summary`` and ``Text`` lose leading and trailing U+0020 only;
* nulls are filled: ProfileName 'Unknown', both counts 0, Summary
  'No summary provided', Text 'No text provided' (blank text stays blank);
* only rows with Score from 1 to 5 are kept;
* ``score_normalized`` = round((Score - 1) / 4, 3).

Counts are only cast, never repaired: negative or inconsistent values stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_CONTRACT = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("UserId", T.StringType()),
        T.StructField("ProfileName", T.StringType()),
        T.StructField("HelpfulnessNumerator", T.IntegerType()),
        T.StructField("HelpfulnessDenominator", T.IntegerType()),
        T.StructField("Score", T.IntegerType()),
        T.StructField("Summary", T.StringType()),
        T.StructField("Text", T.StringType()),
    ]
)
SOURCE_COLUMNS = [
    "Id", "ProductId", "UserId", "ProfileName", "HelpfulnessNumerator",
    "HelpfulnessDenominator", "Score", "Time", "Summary", "Text",
]
CLEAN_COLUMNS = SOURCE_COLUMNS + ["score_normalized"]
SCORE_MIN, SCORE_MAX = 1, 5
REVIEW_DEFAULTS = {
    "ProfileName": "Unknown",
    "HelpfulnessNumerator": 0,
    "HelpfulnessDenominator": 0,
    "Summary": "No summary provided",
    "Text": "No text provided",
}


class ContractError(ValueError):
    """A required contract column is missing."""


def missing_columns(columns, contract: T.StructType = REVIEW_CONTRACT) -> list[str]:
    """Contract columns absent from ``columns``, in contract order."""
    present = set(columns)
    return [f.name for f in contract.fields if f.name not in present]


def require_columns(df: DataFrame, contract: T.StructType = REVIEW_CONTRACT) -> DataFrame:
    """Raise :class:`ContractError` naming the first missing contract column."""
    missing = missing_columns(df.columns, contract)
    if missing:
        raise ContractError(f"the reviews have no column {missing[0]!r}")
    return df


def cast_expr(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast that never fails: fractions truncate toward zero, values outside the
    target range and other text than a plain number give null.  Text may have spaces
    around it, a sign, and one dot within or after its ASCII digits ('4.0' gives 4)."""
    if isinstance(source, T.StringType) and isinstance(target, T.IntegralType):
        return F.regexp_extract(F.trim(c), r"^([+-]?[0-9]+)(?:[.][0-9]*)?$", 1).try_cast("decimal(38,0)").try_cast(target)
    return c.try_cast(target)


def cast_to_contract(df: DataFrame, contract: T.StructType = REVIEW_CONTRACT) -> DataFrame:
    """Cast every contract column whose type differs; column order is kept."""
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {
        f.name: cast_expr(F.col(f.name), types[f.name], f.dataType)
        for f in contract.fields
        if f.name in types and types[f.name] != f.dataType
    }
    return df.withColumns(changes) if changes else df


def validate(df: DataFrame, contract: T.StructType = REVIEW_CONTRACT) -> DataFrame:
    """Check required columns, then cast to the contract."""
    return cast_to_contract(require_columns(df, contract), contract)


def valid_score(score="Score") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return s.between(SCORE_MIN, SCORE_MAX)


def clean_columns(df: DataFrame) -> DataFrame:
    """Trim and fill the review columns and add ``score_normalized``, without
    the Score filter; the input's columns and order are kept."""
    filled = {
        "Summary": F.coalesce(F.trim("Summary"), F.lit(REVIEW_DEFAULTS["Summary"])),
        "Text": F.coalesce(F.trim("Text"), F.lit(REVIEW_DEFAULTS["Text"])),
        "ProfileName": F.coalesce(F.col("ProfileName"), F.lit(REVIEW_DEFAULTS["ProfileName"])),
        "HelpfulnessNumerator": F.coalesce(F.col("HelpfulnessNumerator"), F.lit(0)).cast("int"),
        "HelpfulnessDenominator": F.coalesce(F.col("HelpfulnessDenominator"), F.lit(0)).cast("int"),
    }
    normalized = F.round((F.col("Score") - F.lit(SCORE_MIN)) / F.lit(SCORE_MAX - SCORE_MIN), 3)
    return df.withColumns(filled).withColumn("score_normalized", normalized)


def clean_reviews(df: DataFrame) -> DataFrame:
    """Trim, fill, filter on Score and add ``score_normalized`` (see module doc).

    The Score filter comes first so that it can reach the scan; the other steps
    are projections and keep the input's columns and order."""
    return clean_columns(df.where(valid_score()))


def quarantine_reason(score_cast: Column) -> Column:
    """Why cleaning drops a row: 'score_missing' or 'score_out_of_range' (null
    when the row is kept)."""
    return F.when(score_cast.isNull(), F.lit("score_missing")).when(
        ~score_cast.between(SCORE_MIN, SCORE_MAX), F.lit("score_out_of_range")
    )


def contract_report(df: DataFrame, contract: T.StructType = REVIEW_CONTRACT) -> list[dict]:
    """Per contract column: found type, action ('ok', 'cast', 'missing') and the
    cast expression counting values the cast turns into null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in contract.fields:
        found = types.get(f.name)
        if found is None:
            out.append({"column_name": f.name, "expected_type": f.dataType.simpleString(), "found_type": None, "action": "missing", "lost": None})
        elif found == f.dataType:
            out.append({"column_name": f.name, "expected_type": f.dataType.simpleString(), "found_type": found.simpleString(), "action": "ok", "lost": None})
        else:
            lost = F.col(f.name).isNotNull() & cast_expr(F.col(f.name), found, f.dataType).isNull()
            out.append({"column_name": f.name, "expected_type": f.dataType.simpleString(), "found_type": found.simpleString(), "action": "cast", "lost": lost})
    return out
