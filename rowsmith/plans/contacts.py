"""Contact-list jobs: co-grouped directories and names with e-mail but no phone.

Names match exactly; NULL names form one group of their own in the directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.format import format_line, joined_list
from rowsmith.operators.relational import anti_join, cogroup, union_all
from rowsmith.sources.sinks import text_sink
from rowsmith.sources.tables import read_table


def contact_directory(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """One row per name in either list with its sorted e-mails and phones (empty lists when absent)."""
    return cogroup({"emails": emails, "phones": phones}, "name", {"emails": "email", "phones": "phone"})


def write_contact_directory(directory: DataFrame, path: str) -> None:
    """One line per name: ``name; emails; phones``."""
    line = format_line("name", joined_list("emails"), joined_list("phones"), sep="; ")
    text_sink(directory.select(line.alias("value")), path)


def staff_contacts(staff: DataFrame) -> DataFrame:
    """Staff rows as (name, email), name being ``first_name last_name``; rows lacking either are left out."""
    named = staff.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    return named.select(F.concat_ws(" ", "first_name", "last_name").alias("name"), "email")


def contact_directory_with_staff(emails: DataFrame, phones: DataFrame, staff_a: DataFrame, staff_b: DataFrame) -> DataFrame:
    """Three-way co-group by name: contact e-mails, contact phones and staff e-mail addresses."""
    staff = union_all(staff_contacts(staff_a), staff_contacts(staff_b))
    return cogroup(
        {"emails": emails, "phones": phones, "staff_emails": staff},
        "name",
        {"emails": "email", "phones": "phone", "staff_emails": "email"},
    )


def contacts_missing_phone(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Names with e-mail rows but no phone row at all, with their non-null e-mail count."""
    per_name = emails.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count("email").alias("emails"))
    return anti_join(per_name, phones.select("name").filter(F.col("name").isNotNull()).distinct(), "name")


def _lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "contact_emails"), read_table(spark, data_dir, "contact_phones")


def contact_directory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_directory(*_lists(spark, data_dir))


def contact_directory_with_staff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    emails, phones = _lists(spark, data_dir)
    return contact_directory_with_staff(
        emails, phones, read_table(spark, data_dir, "staff_file_a"), read_table(spark, data_dir, "staff_file_b")
    )


def contacts_missing_phone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts_missing_phone(*_lists(spark, data_dir))
