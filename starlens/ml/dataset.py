"""Labelled examples for category prediction.

Examples are sales with a known product and category; the label is the category's index by
descending frequency (ties by name) and the features are order quantity, sales amount and
freight, unscaled. The train/test split is a seeded hash of each sale's identity and copy
number, so it is the same however the data is partitioned or ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.copies import COPY_INDEX, number_copies
from starlens.operators.lookup import broadcast_if_small, dimension_rows
from starlens.operators.sampling import bernoulli, hash_fold
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables

CATEGORY = "english_product_category_name"
FEATURES = ("order_quantity", "sales_amount", "freight")
LABELED_COLUMNS = (
    *SALE_ID,
    "customer_key",
    "sales_territory_group",
    "order_quantity",
    "sales_amount",
    "freight",
    CATEGORY,
)
TEST_FRACTION = 0.2


def labeled_dataset(star: StarTables) -> DataFrame:
    """Sales with a matching product (inner join), their measures, territory group and category.

    The product side (product -> subcategory -> category) is resolved first, so the fact meets
    a single product lookup; categories stay NULL where a link is missing.
    """
    products = dimension_rows(star.product, "product_key", ["product_subcategory_key"], unique=True)
    subcategories = dimension_rows(
        star.subcategory, "product_subcategory_key", ["product_category_key"]
    )
    categories = dimension_rows(star.category, "product_category_key", [CATEGORY])
    product_side = broadcast_if_small(
        products.join(subcategories, "product_subcategory_key", "left")
        .join(categories, "product_category_key", "left")
        .select("product_key", CATEGORY),
        star.product,
    )
    territories = dimension_rows(
        star.territory, "sales_territory_key", ["sales_territory_group"]
    )
    return (
        star.sales.join(product_side, "product_key")
        .join(territories, "sales_territory_key", "left")
        .select(*LABELED_COLUMNS)
    )


@dataclass(frozen=True)
class LabelIndex:
    """Category names in label order: index 0 is the most frequent."""

    labels: tuple[str, ...]
    counts: tuple[int, ...]

    def label_of(self, category: str | Column) -> Column:
        """The label index of a category name as a double (NULL for an unknown name)."""
        col = F.col(category) if isinstance(category, str) else category
        mapping = F.create_map(
            *[x for i, name in enumerate(self.labels) for x in (F.lit(name), F.lit(float(i)))]
        )
        return mapping[col]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, n, float(i)) for i, (name, n) in enumerate(zip(self.labels, self.counts))]
        return spark.createDataFrame(rows, f"{CATEGORY} string, example_count bigint, label double")

    def indexer(self, input_col: str = CATEGORY, output_col: str = "label") -> StringIndexerModel:
        return StringIndexerModel.from_labels(
            list(self.labels), inputCol=input_col, outputCol=output_col, handleInvalid="error"
        )


def fit_label_index(labeled: DataFrame) -> LabelIndex:
    """Number categories by descending row count, ties by name, over all labelled rows.

    Only one row per category reaches the driver (the category table is small and fixed).
    """
    counts = (
        labeled.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    ordered = sorted(((r[CATEGORY], r["n"]) for r in counts), key=lambda t: (-t[1], t[0]))
    return LabelIndex(tuple(n for n, _ in ordered), tuple(c for _, c in ordered))


def complete_rows(labeled: DataFrame) -> DataFrame:
    """Labelled sales with a category and all three features."""
    return labeled.where(
        F.col(CATEGORY).isNotNull() & F.col("order_quantity").isNotNull()
        & F.col("sales_amount").isNotNull() & F.col("freight").isNotNull()
    )


def examples(labeled: DataFrame, index: LabelIndex) -> DataFrame:
    """Rows with a category and all three features, with ``label`` and a ``copy_index``.

    Identical sales are numbered so each copy is its own example in the split.
    """
    numbered = number_copies(complete_rows(labeled).select(*SALE_ID, CATEGORY, *FEATURES))
    # Rows leave a shuffle in no fixed order; models that sample rows per partition (forest
    # bagging) need one, so each partition is sorted by example identity (no extra shuffle).
    numbered = numbered.sortWithinPartitions(*SALE_ID, COPY_INDEX)
    return numbered.select(
        *SALE_ID,
        COPY_INDEX,
        index.label_of(CATEGORY).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )


def feature_array() -> Column:
    return F.array(*[F.col(c).cast("double") for c in FEATURES])


def is_test(seed: int) -> Column:
    """True for test examples: each example independently with probability 0.2."""
    return bernoulli(seed, [*SALE_ID, COPY_INDEX], TEST_FRACTION, salt="split")


def with_split(df: DataFrame, seed: int = 42) -> DataFrame:
    return df.withColumn("split", F.when(is_test(seed), F.lit("test")).otherwise(F.lit("train")))


def train_test(df: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    test = is_test(seed)
    return df.where(~test), df.where(test)


def with_folds(train: DataFrame, folds: int, seed: int = 42, col: str = "fold") -> DataFrame:
    """Assign each training example to one of ``folds`` folds by a differently salted hash."""
    return train.withColumn(col, hash_fold(seed, [*SALE_ID, COPY_INDEX], folds))
