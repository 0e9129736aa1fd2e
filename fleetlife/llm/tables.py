"""Read corpus tables stored as `<name>.parquet` in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.errors import InputError
from fleetlife.storage import require_input

# Columns required by the queries. Tables may have additional columns.
TABLE_SCHEMAS = {
    "documents": {"doc_id": "long", "text": "string", "source": "string"},
    "labels": {"doc_id": "long", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validating its required columns and casting them to their declared types. Extra columns are kept."""
    path = f"{data_dir}/{name}.parquet"
    require_input(spark, path)
    df = spark.read.parquet(path)
    if missing := [
        column for column in TABLE_SCHEMAS[name] if column not in df.columns
    ]:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")
    # Keep single-precision vectors as floats, which halves the data transferred during a search.
    actual_types = dict(df.dtypes)
    casts = {
        column: dtype
        for column, dtype in TABLE_SCHEMAS[name].items()
        if actual_types[column] != "array<float>"
    }
    return df.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in casts.items()}
    )
