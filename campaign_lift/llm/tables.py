"""Input table schemas for the corpus jobs. Columns not listed here are ignored."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from campaign_lift.sources.schemas import ID, TEXT, InputTable

DOCUMENTS = InputTable(
    "documents",
    StructType()
    .add("doc_id", ID)
    .add("text", TEXT)
    .add("lang", TEXT)
    .add("source", TEXT)
    .add("n_chars", LongType()),
    optional=("lang", "source", "n_chars"),
)
BENCHMARK = InputTable("benchmark", StructType().add("item_id", ID).add("text", TEXT))
LABELS = InputTable(
    "labels", StructType().add("doc_id", ID).add("toxic", IntegerType())
)
PAGES = InputTable(
    "pages", StructType().add("page_id", ID).add("url", TEXT).add("html", TEXT)
)
EMBEDDINGS = InputTable(
    "embeddings",
    StructType()
    .add("vec_id", ID)
    .add("embedding", ArrayType(DoubleType()))
    .add("label", ID),
)
CONVERSATIONS = InputTable(
    "conversations",
    StructType()
    .add("conv_id", ID)
    .add("turn", LongType())
    .add("role", TEXT)
    .add("text", TEXT),
)
