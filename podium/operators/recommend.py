"""Talk recommendations from each user's own attendance and grades.

A user's affinity for a speaker grows with the speaker's accepted talks the
user attended and with how the user graded them (grades above the middle
of the scale raise it, grades below lower it).  Every accepted talk by a
speaker the user has positive affinity for, and which the user has not
attended, is a candidate scored by that affinity plus the talk's mean
grade on a 0..1 scale (0.5 when ungraded).  Each user gets the ``k`` best.

Only (user, speaker) and (user, talk) pairs the user's own rows produce
are formed; users are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.common import accepted, counted_grades, distinct_pairs, top_k_per_group

GRADE_MIDDLE = 5.0


def recommended_talks(talks: DataFrame, grades: DataFrame, attendance: DataFrame, k: int = 5) -> DataFrame:
    acc = accepted(talks).select("talk_id", "speaker", "start_ts", "title", "room")
    by_speaker = acc.select("talk_id", "speaker")
    seen = distinct_pairs(attendance, "user_id", "talk_id")
    visits = (seen.join(by_speaker, "talk_id").groupBy("user_id", "speaker")
              .agg(F.count(F.lit(1)).alias("_visits")))
    liking = (counted_grades(grades).filter(F.col("user_id").isNotNull()).join(by_speaker, "talk_id")
              .groupBy("user_id", "speaker").agg(F.avg("grade").alias("_liking")))
    affinity = (visits.join(liking, ["user_id", "speaker"], "full")
                .select("user_id", "speaker",
                        (F.coalesce("_visits", F.lit(0))
                         + F.coalesce((F.col("_liking") - GRADE_MIDDLE) / GRADE_MIDDLE, F.lit(0.0))).alias("_aff"))
                .filter(F.col("_aff") > 0))
    quality = counted_grades(grades).groupBy("talk_id").agg((F.avg("grade") / 10.0).alias("_quality"))
    cands = (affinity.join(acc, "speaker").join(seen, ["user_id", "talk_id"], "left_anti")
             .join(quality, "talk_id", "left")
             .withColumn("score", F.col("_aff") + F.coalesce("_quality", F.lit(0.5))))
    best = top_k_per_group(cands, "user_id", k, [F.col("score").desc(), F.col("talk_id")])
    return best.select(F.col("user_id").alias("login"), F.col("talk_id").alias("talk"),
                       F.col("speaker").alias("speakerlogin"), F.col("start_ts").alias("start_timestamp"),
                       "title", "room", "score")
