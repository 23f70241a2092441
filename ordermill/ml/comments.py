"""Complaint classification and topic modelling for review comments."""

from datetime import date
from itertools import chain

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of
from ordermill.functions.commerce import has_low_score
from ordermill.functions.text import blank_to_null
from ordermill.ml import training
from ordermill.session import checkpoint

NUM_HASH_BUCKETS = 2**16
TOPIC_PASSES = 20
TERMS_PER_TOPIC = 5


def label_comments(latest_reviews: DataFrame) -> DataFrame:
    """Return the answered reviews that have a comment, labelling scores of 1 or 2 as complaints."""
    return latest_reviews.dropna(subset=["review_comment", "answered_at"]).select(
        "order_id",
        "review_comment",
        day_of("answered_at").alias("answered_on"),
        has_low_score().alias("is_complaint"),
    )


def train_complaint_model(comments: DataFrame, cutoff: date, path: str) -> None:
    """Fit and save a bag-of-words logistic regression on the comments answered before ``cutoff``."""
    train_df = comments.filter(F.col("answered_on") < cutoff).withColumn(
        "label", F.col("is_complaint").cast("double")
    )
    feature_stages = [
        _build_tokenizer(),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_BUCKETS,
            binary=True,
        ),
    ]
    training.fit(
        train_df,
        feature_stages,
        LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4),
        [0.0, 1.0],
    ).save(path)


def score_complaints(comments: DataFrame, path: str) -> DataFrame:
    """Predict each comment's ``complaint_probability`` with the saved model."""
    scored = PipelineModel.load(path).transform(comments)
    return scored.select(
        "order_id",
        training.positive_probability().alias("complaint_probability"),
        "is_complaint",
    )


def assign_complaint_topics(reviews: DataFrame, topics: int = 8) -> DataFrame:
    """Assign each distinct low-score comment its dominant topic using latent Dirichlet allocation (LDA).

    ``topic_terms`` lists the topic's top terms and ``topic_share`` is the topic's weight in the comment.
    A comment that shares no terms with any other after stop word removal is kept with a null topic.
    Terms are hashed to bound the model size regardless of vocabulary size, and every iteration uses all comments.
    """
    comment = blank_to_null(F.col("review_comment_message")).alias("review_comment")
    complaints = reviews.filter(has_low_score()).select(
        "review_id", "order_id", "review_score", comment
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    distinct_complaints = complaints.dropna(subset="review_comment").distinct()
    documents = checkpoint(
        remover.transform(_build_tokenizer().transform(distinct_complaints)).drop(
            "words"
        )
    )

    # There are at most NUM_HASH_BUCKETS distinct buckets, so a vocabulary of that size is never truncated.
    hashed = documents.withColumn("buckets", F.transform("terms", _hash_bucket))
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=NUM_HASH_BUCKETS, minDF=2
    ).fit(hashed)
    if buckets := vectorizer.vocabulary:
        vectorized = vectorizer.transform(hashed)
        model = LDA(
            k=topics,
            maxIter=TOPIC_PASSES,
            subsamplingRate=1.0,
            learningOffset=1.0,
            seed=1,
        ).fit(vectorized)
        topic_rows = model.describeTopics(TERMS_PER_TOPIC).orderBy("topic").collect()
        labels = _build_topic_labels(
            [[buckets[index] for index in row.termIndices] for row in topic_rows],
            documents,
        )
        doc_topics = model.transform(vectorized).withColumn(
            "mix", vector_to_array(F.col("topicDistribution"))
        )
    else:
        labels = [""]
        doc_topics = documents.withColumn("mix", F.array(F.lit(0.0)))

    topic_share = F.nullif(F.array_max("mix"), F.lit(0.0))
    topic = F.array_position("mix", topic_share).cast("int") - 1
    return doc_topics.select(
        *complaints.columns,
        topic.alias("topic"),
        F.get(F.lit(labels), topic).alias("topic_terms"),
        topic_share.alias("topic_share"),
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(NUM_HASH_BUCKETS)).cast("string")


def _build_topic_labels(
    top_buckets: list[list[str]], documents: DataFrame
) -> list[str]:
    """Build each topic's label from the most frequent word in each of its top hash buckets."""
    words = documents.select(F.explode("terms").alias("word")).withColumn(
        "bucket", _hash_bucket(F.col("word"))
    )
    counts = (
        words.filter(F.col("bucket").isin(*chain(*top_buckets)))
        .groupBy("bucket", "word")
        .count()
    )
    word_by_bucket = dict(
        counts.groupBy("bucket").agg(F.max(F.struct("count", "word"))["word"]).collect()
    )
    return [
        " ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in top_buckets
    ]


def _build_tokenizer() -> Transformer:
    """Build a transformer that splits the full comment into lowercase words and individual emoji."""
    words_expr = r"regexp_extract_all(lower(coalesce(review_comment, '')), r'[\p{L}\p{M}\p{N}]+|\p{So}', 0)"
    return SQLTransformer(statement=f"SELECT *, {words_expr} AS words FROM __THIS__")
