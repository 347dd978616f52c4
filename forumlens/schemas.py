"""Declared schemas of the raw exports, the curated tables and the results.

Readers always pass a schema: no inference pass over the data, and types that
do not drift (a tag folder named ``007`` stays the string ``"007"``).
"""

from pyspark.sql import types as T

S, L, TS, D, I, B = T.StringType(), T.LongType(), T.TimestampType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


QUESTIONS = struct(("id", S), ("owner_id", S), ("created_at", TS), ("closed_at", TS),
                   ("score", L), ("title", S), ("body", S))
ANSWERS = struct(("id", S), ("owner_id", S), ("created_at", TS), ("question_id", S),
                 ("score", L), ("body", S))
TAGS = struct(("question_id", S), ("tag", S))
POST_UPDATES = struct(("post_id", S), ("updated_at", TS), ("score", L), ("closed_at", TS),
                      ("deleted", B))
TREND_COEFFICIENTS = struct(("tag", S), ("slope", D), ("intercept", D))

RAW = {
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "tags": TAGS,
    "post_updates": POST_UPDATES,
    "trend_coefficients": TREND_COEFFICIENTS,
}

# Header names of the CSV exports, in column order. Columns bind by position.
CSV_HEADERS = {
    "questions": ["Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score", "Title", "Body"],
    "answers": ["Id", "OwnerUserId", "CreationDate", "ParentId", "Score", "Body"],
    "tags": ["Id", "Tag"],
}

CURATED_QUESTIONS = struct(("id", S), ("owner_id", S), ("created_at", TS), ("score", L), ("tag", S))
CURATED_ANSWERS = struct(("id", S), ("owner_id", S), ("created_at", TS), ("question_id", S),
                         ("score", L), ("tag", S))
CORPUS = struct(("id", S), ("body", S), ("tag", S))

CURATED = {"questions": CURATED_QUESTIONS, "answers": CURATED_ANSWERS, "corpus": CORPUS}

RESULTS = {
    "answer_speed": struct(("tag", S), ("avg_answer_hours", D)),
    "engagement_by_tag": struct(("tag", S), ("avg_question_score", D), ("avg_answer_score", D),
                                ("total_questions", L), ("total_answers", L)),
    "top_tags_by_year": struct(("tag", S), ("year", I), ("n_questions", L)),
    "monthly_tag_usage": struct(("tag", S), ("year", I), ("month", I), ("n_questions", L)),
    "question_user_percentiles": struct(("percentile", D), ("fraction_of_questions_created", D),
                                        ("n_posts", L)),
    "answer_user_percentiles": struct(("percentile", D), ("fraction_of_answers_created", D),
                                      ("n_posts", L)),
}
