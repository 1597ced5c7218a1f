r"""CSV exports read by position into the fixed schemas.

The CRM writes comma-separated files with optional double quotes, doubled
quotes inside quoted fields, CRLF line ends and one header line.  Fields bind
by position, not by header name.  An empty field without quotes or ``\N`` stands
for NULL, ``""`` for ''.  So that the text ``\N`` can be told from NULL, a text of
backslashes and a final N carries one more backslash in the file.

Every field is read as text and typed afterwards.  A damaged record neither
stops the read nor loses a value unseen: it comes back with a reason in
``malformed`` and its text in ``record``, for the load jobs to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StringType, StructField, StructType

from pipelens import schemas
from pipelens.functions.text import blank_to_null, parse_amount, parse_date, parse_price, parse_whole

# Columns of each CSV export in file order; the deal export has no extract_ts.
CSV_COLUMNS = {
    "accounts": [f.name for f in schemas.ACCOUNTS.fields],
    "products": [f.name for f in schemas.PRODUCTS.fields],
    "sales_teams": [f.name for f in schemas.SALES_TEAMS.fields],
    "sales_pipeline": [f.name for f in schemas.DEAL_FEED.fields if f.name != "extract_ts"],
}
TYPED_SCHEMAS = {**schemas.DIMENSION_SCHEMAS, "sales_pipeline": schemas.DEALS}

# The marker a CSV export writes for a NULL field, and a text that would look like it.
NULL_MARKER = r"\N"
ESCAPED_MARKER = r"^\\(\\+N)\z"

# Why a record can't be used: too few or too many fields, or a date or number that doesn't parse.
FIELD_COUNT, BAD_VALUE = schemas.FIELD_COUNT, "bad_value"


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = False) -> DataFrame:
    """All fields as text, by position, header skipped.

    ``record`` holds the whole text of a record with the wrong number of fields, else NULL.
    """
    text_schema = StructType([StructField(c, StringType(), True) for c in [*columns, "record"]])
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "record")
        .option("multiLine", multiline)
        .option("emptyValue", "")
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    unescaped = [F.regexp_replace(c, ESCAPED_MARKER, "$1").alias(c) for c in columns]
    return df.select(*unescaped, "record")


def parsed(text: Column, dtype: DataType) -> Column:
    """A field's value in its type; NULL if it is blank or doesn't parse."""
    if isinstance(dtype, StringType):
        return text
    text = blank_to_null(text)
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, IntegerType):
        return parse_whole(text)
    return parse_amount(text) if dtype == schemas.MONEY else parse_price(text)


def load_csv(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """Read one CSV export into its table's fixed shape, plus ``malformed`` and ``record``.

    Dimensions come back typed.  The deal export comes back in the raw feed shape, text
    dates and amount included, with ``extract_ts`` NULL; load it with ``load_deals``.
    ``malformed`` is NULL for sound records, 'field_count' or 'bad_value'.
    """
    columns = CSV_COLUMNS[table]
    text = read_csv_text(spark, path, columns, multiline)
    types = {f.name: f.dataType for f in TYPED_SCHEMAS[table].fields}
    unparsed = [
        blank_to_null(F.col(c)).isNotNull() & parsed(F.col(c), types[c]).isNull()
        for c in columns
        if not isinstance(types[c], StringType)
    ]
    bad_value = F.exists(F.array(F.lit(False), *unparsed), lambda bad: bad)
    reason = F.when(F.col("record").isNotNull(), FIELD_COUNT).when(bad_value, BAD_VALUE)
    flagged = text.withColumn("malformed", reason).withColumn(
        "record", F.when(F.col("malformed").isNotNull(), F.coalesce("record", F.to_csv(F.struct(*columns))))
    )
    if table == "sales_pipeline":
        return flagged.withColumn("extract_ts", F.lit(None).cast("timestamp"))
    return flagged.select(*[parsed(F.col(c), types[c]).alias(c) for c in columns], "malformed", "record")


def load_csv_exports(
    spark: SparkSession, folder: str, multiline: bool = False, names: tuple[str, ...] = tuple(CSV_COLUMNS)
) -> dict[str, DataFrame]:
    """The CSV exports of a folder, by default all four: accounts.csv, products.csv,
    sales_teams.csv and sales_pipeline.csv."""
    base = folder.rstrip("/")
    return {name: load_csv(spark, f"{base}/{name}.csv", name, multiline) for name in names}
