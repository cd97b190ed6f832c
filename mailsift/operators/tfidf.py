"""Convert messages to sparse feature vectors."""

from __future__ import annotations

import uuid
from dataclasses import asdict
from weakref import WeakValueDictionary

import pyarrow as pa
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    from_json,
    inline,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    substring,
    to_json,
    try_divide,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from mailsift.functions.terms import UNIGRAM_BIGRAM_ANALYZER, Analyzer, count_terms
from mailsift.operators.joins import fits_broadcast, map_distinct_values, salted_join
from mailsift.operators.ordering import with_running_totals
from mailsift.operators.vocabulary import FeatureConfig
from mailsift.runtime import materialize
from mailsift.sources.versions import StoredTable

HASH_BUCKETS = 1 << 20

_COUNT_VECTORIZER_CACHE: WeakValueDictionary[tuple, CountVectorizerModel] = (
    WeakValueDictionary()
)


def vector_indices(vector_col: str) -> Column:
    """Return the indices of a sparse vector in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def vector_values(vector_col: str) -> Column:
    """Return the values of a sparse vector in index order."""
    return unwrap_udt(vector_col)["values"]


def vector_sum(vector_col: str) -> Column:
    """Sum a vector's values in a fixed order, so equal vectors produce exactly equal sums."""
    return aggregate(
        vector_values(vector_col), lit(0.0), lambda acc, value: acc + value
    )


def feature_arrays() -> list[Column]:
    """Return `features` as the array columns `term_ids` and `tfidf`."""
    return [
        vector_indices("features").alias("term_ids"),
        vector_values("features").alias("tfidf"),
    ]


def explode_features() -> Column:
    """Explode `features` into one (`term_id`, `tfidf`) row per entry."""
    return inline(arrays_zip(*feature_arrays())).alias("term_id", "tfidf")


class Vectorizer:
    """Vectorizes messages using a vocabulary of `term`, `idf` and optionally `weight`.

    Terms are indexed from 0 in code point order. A vocabulary that is small enough to broadcast
    uses a map-side lookup with no shuffle. A larger one uses a join.
    """

    def __init__(
        self, vocabulary: DataFrame, analyzer: Analyzer = UNIGRAM_BIGRAM_ANALYZER
    ) -> None:
        self.vocabulary = vocabulary
        self.analyzer = analyzer
        self._factors = [
            name for name in ("idf", "weight") if name in vocabulary.columns
        ]
        table = vocabulary.select("term", *self._factors)
        self._is_small = fits_broadcast(table)
        lookup_cls = _BroadcastLookup if self._is_small else _JoinedLookup
        self._lookup = lookup_cls(table, analyzer.sublinear_tf)

    def transform(self, messages: DataFrame) -> DataFrame:
        """Tokenize `body_clean` into `terms`, keeping repeats, and add the vectors from `weigh`."""
        return self.weigh(messages.withColumn("terms", self.analyzer.terms()))

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add sparse vectors for the in-vocabulary `terms`; the vectors are empty if none match.

        `counts` holds the term counts and `features` their L2-normalized TF-IDF values.
        If the vocabulary has weights, `products` holds each feature multiplied by its weight.
        """
        return self._lookup.weigh(df)

    def cells(self, messages: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the features in long format: `keep_cols`, `term`, `term_id` and `tfidf`."""
        exploded = self.transform(messages).select(*keep_cols, explode_features())
        term_lookup = self.vocabulary.select("term_id", "term")
        if self._is_small:
            joined = exploded.join(broadcast(term_lookup), "term_id")
        else:
            joined = salted_join(exploded, term_lookup, ["term_id"], "inner")
        return joined.select(*keep_cols, "term", "term_id", "tfidf")


def save_vocabulary(
    table: StoredTable, vocabulary: DataFrame, features: FeatureConfig
) -> DataFrame:
    """Save a vocabulary together with the feature config used to fit it."""
    return table.publish(vocabulary, features=asdict(features))


def load_vectorizer(table: StoredTable) -> Vectorizer:
    """Load a vectorizer from a table written by `save_vocabulary`."""
    return Vectorizer(
        table.read(), Analyzer(**table.current().manifest["features"]["analyzer"])
    )


def _sublinear_tf(count: Column) -> Column:
    return 1 + log(count)


class _BroadcastLookup:
    def __init__(self, table: DataFrame, sublinear_tf: bool) -> None:
        arrow_table = table.toArrow().sort_by("term")
        if not arrow_table.num_rows:
            # Vectors need at least one dimension. Pad with the empty term, which no analyzer emits.
            arrow_table = pa.Table.from_pylist(
                [{"term": "", "idf": 0.0, "weight": 0.0}], arrow_table.schema
            )

        def build_scaler(
            factor_col: str, input_col: str, output_col: str
        ) -> ElementwiseProduct:
            factors = Vectors.dense(arrow_table[factor_col].to_numpy())
            return ElementwiseProduct(
                scalingVec=factors, inputCol=input_col, outputCol=output_col
            )

        self._counter = _get_count_vectorizer(
            table.sparkSession, tuple(arrow_table["term"].to_pylist())
        )
        self._frequencies = col("counts")
        if sublinear_tf:
            log_tf = F.transform(vector_values("counts"), _sublinear_tf)
            self._frequencies = _sparse_vector(
                arrow_table.num_rows, vector_indices("counts"), log_tf
            )
        self._stages = [
            build_scaler("idf", "frequencies", "unscaled"),
            Normalizer(inputCol="unscaled", outputCol="features"),
        ]
        if "weight" in table.columns:
            self._stages.append(build_scaler("weight", "features", "products"))

    def weigh(self, df: DataFrame) -> DataFrame:
        df = self._counter.transform(df).withColumn("frequencies", self._frequencies)
        for stage in self._stages:
            df = stage.transform(df)
        return df.drop("frequencies", "unscaled")


def _get_count_vectorizer(
    spark: SparkSession, terms: tuple[str, ...]
) -> CountVectorizerModel:
    """Like `CountVectorizerModel.from_vocabulary`, but with one JVM call instead of one per term.

    Models in use at the same time share one cached vectorizer and broadcast if their terms match.
    """
    cache_key = (spark.sparkContext.applicationId, terms)
    if (model := _COUNT_VECTORIZER_CACHE.get(cache_key)) is None:
        jvm = spark._jvm
        separator = f"<{uuid.uuid4().hex[:12]}>"
        java_terms = jvm.java.util.regex.Pattern.compile(separator).split(
            separator.join(terms), -1
        )
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        _COUNT_VECTORIZER_CACHE[cache_key] = model.setInputCol("terms").setOutputCol(
            "counts"
        )
    return model


class _JoinedLookup:
    def __init__(self, table: DataFrame, sublinear_tf: bool) -> None:
        bucketed = table.withColumn("bucket", substring("term", 1, 2))
        indexed = with_running_totals(bucketed, [], ["term"], {"place": lit(1)})
        term_id = (col("place") - 1).cast("int").alias("term_id")
        self._table = materialize(indexed.select(term_id, *table.columns))
        self._size = self._table.count()
        self._sublinear_tf = sublinear_tf

    def weigh(self, df: DataFrame) -> DataFrame:
        with_entries = map_distinct_values(df, "terms", self._known_terms)
        entries = coalesce("cells", array().cast(with_entries.schema["cells"].dataType))

        def build_vector(value_fn) -> Column:
            return _sparse_vector(
                self._size, entries["term_id"], F.transform(entries, value_fn)
            )

        def normalize(entry: Column) -> Column:
            return coalesce(try_divide(entry["unscaled"], "length"), lit(0.0))

        vectors = {
            "counts": build_vector(lambda entry: entry["n"]),
            "features": build_vector(normalize),
        }
        if "weight" in self._table.columns:
            vectors["products"] = build_vector(
                lambda entry: normalize(entry) * entry["weight"]
            )
        return with_entries.withColumns(vectors).drop("cells", "length")

    def _known_terms(self, documents: DataFrame) -> DataFrame:
        term_counts = documents.select("value_key", inline(count_terms(col("terms"))))
        matched = salted_join(term_counts, self._table, ["term"], "inner")
        tf = _sublinear_tf(col("n")) if self._sublinear_tf else col("n")
        raw_tfidf = (tf * col("idf")).alias("unscaled")
        entry = struct(*self._table.drop("term", "idf").columns, "n", raw_tfidf)
        entries = matched.groupBy("value_key").agg(
            sort_array(collect_list(entry)).alias("cells")
        )
        squared_norm = aggregate(
            "cells", lit(0.0), lambda acc, x: acc + x["unscaled"] ** 2
        )
        return entries.withColumn("length", sqrt(squared_norm))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from columns via JSON, the only way that stays within the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector)), schema)["vector"]


def with_hashed_counts(
    messages: DataFrame,
    analyzer: Analyzer = UNIGRAM_BIGRAM_ANALYZER,
    n_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Add `n_terms`, the terms' hash `buckets` and their `counts`. No fitting is required."""
    hasher = HashingTF(numFeatures=n_buckets, inputCol="terms", outputCol="hashed")
    return hasher.transform(messages.withColumn("terms", analyzer.terms())).select(
        *messages.columns,
        F.size("terms").cast("long").alias("n_terms"),
        vector_indices("hashed").alias("buckets"),
        vector_values("hashed").cast("array<int>").alias("counts"),
    )


def vocabulary_coverage(messages: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Count out-of-vocabulary term occurrences and messages with no known terms, per split."""
    term_counts = vectorizer.transform(messages).select(
        "split",
        F.size("terms").alias("all"),
        vector_sum("counts").cast("long").alias("known"),
    )
    n_unknown = F.sum("all") - F.sum("known")
    return term_counts.groupBy("split").agg(
        F.count("*").alias("n_messages"),
        F.sum("all").alias("n_terms"),
        n_unknown.alias("n_unknown"),
        try_divide(n_unknown, F.sum("all")).alias("unknown_rate"),
        count_if(col("known") == 0).alias("n_empty"),
    )
