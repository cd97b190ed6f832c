"""Corpus feature extraction: tokens, terms, vocabularies, feature vectors and id sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, size

from mailsift.functions.terms import (
    UNIGRAM_BIGRAM_ANALYZER,
    Analyzer,
    count_terms,
    word_tokens,
)
from mailsift.models import naive_bayes
from mailsift.models.training_set import TrainingSet
from mailsift.operators import estimates, sequences, tfidf
from mailsift.operators.splits import get_labelled_split
from mailsift.operators.vocabulary import (
    DEFAULT_FEATURES,
    FeatureConfig,
    fit_vocabulary,
)
from mailsift.runtime import materialize
from mailsift.sources.schemas import (
    CORPUS,
    CORPUS_KEY,
    SAVED_TERMS,
    SPLITS,
    WORD_PIECES,
)
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into the tokens used by all word-level features."""
    tokens = _load_corpus(spark, data_dir).select(
        "msg_no", word_tokens("body_clean").alias("tokens")
    )
    return tokens.withColumn("n_tokens", size("tokens"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each message, without a shuffle."""
    return _load_corpus(spark, data_dir).select(
        "msg_no", inline(count_terms(UNIGRAM_BIGRAM_ANALYZER.terms()))
    )


def distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams, to size the vocabulary."""
    return estimates.estimate_distinct_terms(_load_corpus(spark, data_dir))


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1,000 most frequent terms in the training split."""
    return estimates.estimate_frequent_terms(
        get_labelled_split(_load_corpus(spark, data_dir), "train")
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of the 100,000 most frequent training terms with their IDF."""
    vocabulary = fit_vocabulary(
        get_labelled_split(_load_corpus(spark, data_dir), "train")
    )
    table = Workspace(spark, work_dir).table("vocabularies", "tfidf")
    return tfidf.save_vocabulary(table, vocabulary, DEFAULT_FEATURES)


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF features for each message using the training vocabulary."""
    corpus = _load_corpus(spark, data_dir)
    return _build_training_set(corpus).vectorizer.cells(corpus, "msg_no")


def tfidf_with_options(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply TF-IDF with stop word removal, min_df/max_df pruning and sublinear TF."""
    corpus = _load_corpus(spark, data_dir)
    analyzer = Analyzer(stop_words=("the", "to", "and", "of"), sublinear_tf=True)
    features = FeatureConfig(analyzer=analyzer, min_df=2, max_df=0.4)
    table = Workspace(spark, work_dir).table("vocabularies", "tfidf_pruned")
    vocabulary = fit_vocabulary(get_labelled_split(corpus, "train"), features)
    tfidf.save_vocabulary(table, vocabulary, features)
    return tfidf.load_vectorizer(table).cells(corpus, "msg_no")


def char_ngram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build character unigram and bigram TF-IDF features, which are robust to obfuscated words."""
    corpus = _load_corpus(spark, data_dir)
    training_set = _build_training_set(corpus, FeatureConfig(analyzer=Analyzer("char")))
    return training_set.vectorizer.cells(corpus, "msg_no").drop("term_id")


def tfidf_apply_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse vector per message from the saved vocabulary of 'lr', without refitting."""
    vocabulary = (
        load(spark, data_dir, SAVED_TERMS)
        .filter(col("model") == "lr")
        .select("term", "idf")
    )
    vectors = tfidf.Vectorizer(vocabulary).transform(_load_corpus(spark, data_dir))
    return vectors.select("msg_no", *tfidf.feature_arrays())


def hashing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fixed-size term count vectors with feature hashing, which needs no vocabulary."""
    hashed = tfidf.with_hashed_counts(_load_corpus(spark, data_dir))
    return hashed.select("msg_no", "n_terms", "buckets", "counts")


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 50 terms per class by difference in mean TF-IDF from the other class."""
    return naive_bayes.top_terms_per_class(
        _build_training_set(_load_corpus(spark, data_dir))
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each split's out-of-vocabulary rate against the training vocabulary."""
    corpus = _load_corpus(spark, data_dir)
    splits_df = corpus.filter(col("split").isin(*SPLITS))
    return tfidf.vocabulary_coverage(splits_df, _build_training_set(corpus).vectorizer)


def token_id_sequences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a vocabulary of 30,000 training words and encode each message as 512 token ids."""
    corpus = _load_corpus(spark, data_dir)
    fitted_vocabulary = sequences.fit_word_vocabulary(
        get_labelled_split(corpus, "train")
    )
    vocabulary = (
        Workspace(spark, work_dir)
        .table("vocabularies", "words")
        .publish(fitted_vocabulary)
    )
    encoded = sequences.WordIds(vocabulary).encode(corpus)
    padded = sequences.pad_ids(encoded, lit(sequences.MAX_SEQUENCE_LENGTH))
    return padded.select("msg_no", "n_tokens", "ids")


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training sequences into batches of 32, each padded to its longest sequence."""
    train_df = get_labelled_split(_load_corpus(spark, data_dir), "train")
    encoder = sequences.WordIds(materialize(sequences.fit_word_vocabulary(train_df)))
    encoded = encoder.encode(train_df).select("msg_no", "label", "ids")
    batched = sequences.padded_batches(encoded, CORPUS_KEY)
    return batched.select("msg_no", "label", "n_tokens", "batch_no", "ids")


def subword_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as WordPiece ids, truncated and padded for a text encoder."""
    encoder = sequences.WordPieces(load(spark, data_dir, WORD_PIECES))
    encoded = encoder.encode(_load_corpus(spark, data_dir)).select("msg_no", "ids")
    return sequences.pad_to_longest(encoded, "n_ids").select("msg_no", "n_ids", "ids")


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CORPUS, spread=True)


def _build_training_set(
    corpus: DataFrame, features: FeatureConfig = DEFAULT_FEATURES
) -> TrainingSet:
    return TrainingSet(get_labelled_split(corpus, "train"), CORPUS_KEY, features)
