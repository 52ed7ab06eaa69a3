"""Text processing jobs for stored reviews: normalisation, tokenisation, complaint terms and TF-IDF features."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import TITLE_AND_TEXT
from starsift.operators import terms, tfidf
from starsift.schema import MIN_REVIEWS
from starsift.sources.outputs import OutputFolder
from starsift.sources.tables import stop_words, read_stored_reviews


def model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review's title and body, and remove URLs, punctuation and stop words other than negations."""
    reviews = terms.with_model_text(
        read_stored_reviews(spark, data_dir), stop_words(spark, data_dir)
    )
    return reviews.select("review_id", "clean_text", "model_text")


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each review into the unigrams and bigrams used by the model and the term reports."""
    return terms.terms_per_review(
        read_stored_reviews(spark, data_dir),
        TITLE_AND_TEXT,
        stop_words(spark, data_dir),
    )


def negative_terms(
    spark: SparkSession, data_dir: str, limit: int = terms.REPORT_TERMS
) -> DataFrame:
    """Find the most frequent unigrams and bigrams in negative reviews."""
    return terms.complaint_terms(
        read_stored_reviews(spark, data_dir), stop_words(spark, data_dir), limit
    )


def product_negative_terms(
    spark: SparkSession, data_dir: str, limit: int = terms.TERMS_PER_GROUP
) -> DataFrame:
    """Find the top complaint terms for each product, with no minimum negative review count."""
    return terms.product_complaint_terms(
        read_stored_reviews(spark, data_dir), stop_words(spark, data_dir), limit
    )


def segment_negative_terms(
    spark: SparkSession,
    data_dir: str,
    limit: int = terms.TERMS_PER_GROUP,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Find the top complaint terms for each category, brand and month with at least ``min_reviews`` reviews."""
    reviews = read_stored_reviews(spark, data_dir)
    return terms.segment_complaint_terms(
        reviews, stop_words(spark, data_dir), limit, min_reviews
    )


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_terms: int = tfidf.VOCABULARY_TERMS,
) -> DataFrame:
    """Fit the model's vocabulary and inverse document frequencies, and save them for use on other reviews."""
    reviews = read_stored_reviews(spark, data_dir)
    vocabulary = tfidf.vocabulary_table(
        reviews, TITLE_AND_TEXT, stop_words(spark, data_dir), max_terms
    )
    return OutputFolder(spark, output_dir).table("vocabulary", vocabulary)


def tfidf_weights(
    spark: SparkSession, data_dir: str, max_terms: int = tfidf.VOCABULARY_TERMS
) -> DataFrame:
    """Compute each review's L2-normalised TF-IDF vector, with one row per non-zero entry."""
    reviews = read_stored_reviews(spark, data_dir)
    vocabulary = tfidf.Vocabulary.learn(
        reviews, TITLE_AND_TEXT, stop_words(spark, data_dir), max_terms
    )
    return vocabulary.weights(reviews, TITLE_AND_TEXT)
