"""Extract recurring themes from review feedback.

A theme is a key phrase: a sequence of two or more words delimited by punctuation or stop words, as
in Rose et al., "Automatic Keyword Extraction from Individual Documents" (2010). Unlike the topics
of a topic model, key phrases are human-readable and deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewmart.functions.numbers import safe_divide
from crewmart.operators.joins import join_summary
from crewmart.plans.common import get_employee_departments, aggregate_reviews
from crewmart.storage.scratch import materialize

# English stop words, used as key phrase delimiters.
STOP_WORDS = """
    a about after again all also an and any are as at be been before but by can could despite did
    do does for from had has have he her his i if in into is it its more most no not of off on
    once or our out over she should since so some than that the their them then there they this
    to too twice up very was we were when which while who will with without would you your
""".split()


def discover_themes(
    reviews: DataFrame, min_share: float, count: int | None = None
) -> DataFrame:
    """Return the frequent key phrases in a ``theme`` column.

    A phrase must occur in at least two reviews and at least ``min_share`` of reviews with feedback.
    Phrases that contain a more frequent phrase, such as "slow stock count", are dropped as
    redundant. If ``count`` is set, only the top ``count`` remaining themes are returned.
    """
    min_support = max(
        2, min_share * reviews.filter(F.col("feedback").isNotNull()).count()
    )
    phrase_counts = (
        reviews.select(F.explode(_extract_key_phrases()).alias("theme"))
        .groupBy("theme")
        .count()
    )
    frequent = materialize(
        phrase_counts.filter(F.col("count") >= min_support), "phrases"
    )

    candidates = frequent.select(
        F.col("theme").alias("phrase"), F.col("count").alias("own_count")
    )
    redundant = _match_contained_themes(candidates, frequent).filter(
        F.col("count") > F.col("own_count")
    )
    themes = frequent.join(
        redundant.select(F.col("phrase").alias("theme")), "theme", "left_anti"
    )
    if count is not None:
        themes = themes.orderBy(F.desc("count"), "theme").limit(count)
    return materialize(themes.select("theme"), "themes")


def build_theme_report(
    reviews: DataFrame, employee: DataFrame, themes: DataFrame
) -> DataFrame:
    """Return one row per theme and department with at least one review mentioning the theme.

    ``score_gap`` is the theme's average score minus the average of all reviews with feedback.
    ``department_lift`` is the theme's mention rate within the department divided by its overall
    mention rate.
    """
    # Reviews may be duplicated, so assign surrogate IDs and materialize to keep the IDs stable.
    reviews_with_id = reviews.filter(F.col("feedback").isNotNull()).select(
        F.monotonically_increasing_id().alias("review"),
        "employee_id",
        "performance_score",
        _extract_key_phrases().alias("phrase"),
    )
    reviews_with_id = materialize(reviews_with_id, "reviews")
    phrases = reviews_with_id.withColumn("phrase", F.explode("phrase"))
    mentions = _match_contained_themes(phrases, themes).drop("phrase").distinct()
    # Also count every review under a null theme to get the baseline totals.
    tagged = mentions.unionByName(
        reviews_with_id.drop("phrase"), allowMissingColumns=True
    )
    per_employee = materialize(aggregate_reviews(tagged, F.col("theme")), "mentions")

    is_total = F.col("theme").isNull()
    avg_score = safe_divide(F.sum("score_sum"), F.sum("scored_reviews"))
    overall = per_employee.filter(is_total).agg(
        F.struct(F.sum("review_rows").alias("reviews"), avg_score.alias("avg_score"))
    )
    by_theme = per_employee.groupBy("theme").agg(
        F.sum("review_rows").alias("theme_reviews"), avg_score.alias("theme_avg_score")
    )
    # Each department has one row per theme; its total (the null theme) has the highest count.
    department_reviews = F.max("review_count").over(Window.partitionBy("department"))
    by_department = (
        per_employee.join(get_employee_departments(employee), "employee_id")
        .groupBy("theme", "department")
        .agg(F.sum("review_rows").alias("review_count"), avg_score.alias("avg_score"))
        .withColumn(
            "department_share", safe_divide(F.col("review_count"), department_reviews)
        )
        .filter(~is_total)
    )
    overall_share = safe_divide(F.col("theme_reviews"), F.col("overall.reviews"))
    return (
        join_summary(by_department, by_theme, ["theme"])
        .withColumn("overall", overall.scalar())
        .select(
            "theme",
            "theme_reviews",
            "theme_avg_score",
            (F.col("theme_avg_score") - F.col("overall.avg_score")).alias("score_gap"),
            "department",
            "review_count",
            "avg_score",
            safe_divide(F.col("department_share"), overall_share).alias(
                "department_lift"
            ),
        )
    )


def _match_contained_themes(phrases: DataFrame, themes: DataFrame) -> DataFrame:
    """Match each ``phrase`` to every ``theme`` it contains by joining on word n-grams."""
    ngram_sizes = themes.select(F.size(F.split("theme", " "))).distinct().collect()
    ngram = F.array_join(F.slice("words", F.col("start"), F.col("size")), " ")
    return (
        phrases.withColumn("words", F.split("phrase", " "))
        .withColumn(
            "size",
            F.explode(F.lit([size for (size,) in ngram_sizes]).cast("array<int>")),
        )
        .filter(F.col("size") <= F.size("words"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)),
        )
        .select(*phrases.columns, ngram.alias("theme"))
        .join(themes, "theme")
    )


def _extract_key_phrases() -> Column:
    """Return an array of the distinct key phrases in a review's feedback."""
    tokens = F.transform(
        F.split(_normalize_feedback(), " "),
        lambda token: F.when(token.isin(STOP_WORDS), "|").otherwise(token),
    )
    phrases = F.transform(
        F.split(F.array_join(tokens, " "), r"\|"), lambda phrase: F.trim(phrase)
    )
    return F.array_distinct(F.filter(phrases, lambda phrase: phrase.contains(" ")))


def _normalize_feedback() -> Column:
    """Lowercase the feedback, replace punctuation with ``|`` and collapse repeated spaces."""
    padded = F.concat(F.lit("."), F.lower("feedback"), F.lit("."))
    delimited = F.regexp_replace(padded, r"[^\p{L}\p{M}\p{N}' -]+", " | ")
    return F.regexp_replace(delimited, "  +", " ")
