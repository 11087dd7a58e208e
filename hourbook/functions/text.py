"""String expressions for names, labels and null formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate an employee's first and last name, returning null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def blank_if_missing(name: str) -> Column:
    """Cast a column to string for display, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def collation_key(name: str) -> Column:
    """Return a case- and accent-insensitive sort key, so ``beta`` sorts before ``Zeta``."""
    return F.collate(name, "UNICODE_CI_AI")


def classification_label() -> Column:
    """Return the trimmed, lowercased project classification, or an empty string if it is null."""
    normalized = F.translate(
        F.trim("project_classification"), ascii_uppercase, ascii_lowercase
    )
    return F.coalesce(normalized, F.lit(""))


def statement_of_work() -> Column:
    """Return the project's statement of work id, trimmed and uppercased."""
    return F.translate(F.trim("sow_id"), ascii_lowercase, ascii_uppercase)


def strict_integer(name: str, kind: str) -> Column:
    """Parse digits with an optional minus as integer type ``kind``; null if invalid or too big."""
    text = F.col(name)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(kind))
