"""String metrics and hashing. Characters are Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default JSON timestamp format drops microseconds and depends on the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def split_chars(text: Column | str) -> Column:
    return F.split(text, "")


def shannon_entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from character frequencies. Return null for an empty string."""

    def char_probability(char: Column) -> Column:
        char_count = F.length(text) - F.length(F.replace(text, char))
        return F.try_divide(char_count, F.length(text))

    probabilities = F.transform(F.array_distinct(split_chars(text)), char_probability)
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def fingerprint(*columns: str) -> Column:
    """Hash the given columns with SHA-256. The values are client-controlled, so collision resistance is required."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS), 256))


def safe_folder_name(text: Column) -> Column:
    """Return ``text`` if it is a safe directory name, else its hash, so empty or unsafe values stay distinct."""
    is_safe = text.rlike(r"^[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z")
    return F.when(is_safe, text).otherwise(F.concat(F.lit("-"), F.sha2(text, 256)))
