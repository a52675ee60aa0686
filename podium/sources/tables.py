"""Reading the stored tables under their fixed schemas.

Every read passes the fixed schema, so Spark neither infers types nor reads
columns a job does not use (the projection reaches the Parquet scan).

A table that only grows need not be written again to gain rows.  A folder may
hold the new rows alone, with a list (``NAME.parts``) of all the places that
make up the table: those it had before, in other folders, then the new one.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podium import schemas
from podium.sources.sinks import commit_once, read_text, write_text_once


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_parts(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The files or folders that make up stored table ``name``."""
    listed = read_text(spark, os.path.join(data_dir, f"{name}.parts"))
    return [table_path(data_dir, name)] if listed is None else listed.split("\n")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load stored table ``name`` from ``data_dir`` under its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(*table_parts(spark, data_dir, name))


def append_rows(spark: SparkSession, data_dir: str, name: str, new: DataFrame, out_dir: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` with the rows of ``new`` appended, as a table of ``out_dir``.

    Only the new rows are written; the files of ``data_dir`` stay as they are
    and must be kept.  Calling this again after a failure, or after success,
    adds nothing twice.
    """
    added = commit_once(spark, os.path.join(out_dir, f"{name}.added"),
                        lambda path: new.write.mode("errorifexists").parquet(path))
    write_text_once(spark, os.path.join(out_dir, f"{name}.parts"), "\n".join([*table_parts(spark, data_dir, name), added]))
    return read_table(spark, out_dir, name)


class Tables:
    """Lazy accessor for the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.read("conf_users")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("conf_event")

    @cached_property
    def talks_raw(self) -> DataFrame:
        return self.read("conf_talk")

    @cached_property
    def talks(self) -> DataFrame:
        """Talk rows as stored, exported copies included.

        Report operators filter first and then keep one row per talk id
        (``operators.common.one_per_talk``), so filters reach the scan.
        """
        return self.talks_raw

    @cached_property
    def talks_exact(self) -> DataFrame:
        """Distinct talk rows, for audits that must not assume copies agree."""
        return self.talks_raw.distinct()

    @cached_property
    def grades(self) -> DataFrame:
        return self.read("user_evals_talk")

    @cached_property
    def registrations(self) -> DataFrame:
        return self.read("user_registered_for_event")

    @cached_property
    def attendance(self) -> DataFrame:
        return self.read("user_attends_talk")

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("user_proposes_friends")

    @cached_property
    def friendships(self) -> DataFrame:
        return self.read("user_likes_user")

    @cached_property
    def command_log(self) -> DataFrame:
        """The raw command log, redelivered copies included."""
        return self.read("command_log")
