"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import locate, whole_text


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """The digits sum to a multiple of ten, every second one from the right doubled and its digits added."""
    terms = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """ISO 7064 check of an account number: first four characters moved to the end, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _card_valid(value: Column) -> Column:
    # The length is tested first: only a value of 13 to 19 digits is worth a checksum.
    return F.when(F.length(_digits(value)).between(13, 19), luhn_valid(value)).otherwise(False)


def _address_valid(value: Column) -> Column:
    byte = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return value.rlike(f"^{byte}(\\.{byte}){{3}}$")


def _always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``least`` is the score below which a span is dropped: 0 keeps all valid ones."""

    name: str
    pattern: str
    valid: object
    score: float
    supports: str
    doubts: str = "$^"
    least: float = 0.0


# Possessive quantifiers and the look-behinds keep matching linear on very long runs of one character class;
# \G lets a match start right after the last one. Neither changes what is matched.
KINDS = (
    Kind("email", "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
         _always, 0.9, "mail|contact|write to"),
    Kind("ip", "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++", _address_valid, 0.6,
         "\\bip\\b|address|server|host|login", "version|release|section"),
    Kind("card", "[0-9](?:[\\x20-]?[0-9])++", _card_valid, 0.7, "card|visa|credit|payment|paid", "order|isbn|serial"),
    Kind("phone", "\\+[0-9][\\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|tel\\b|call|mobile|fax"),
    Kind("iban", "\\b[A-Z]{2}[0-9]{2}(?:\\x20?[A-Z0-9]{4}){2,7}(?:\\x20?[A-Z0-9]{1,3})?\\b", mod97_valid, 0.8,
         "iban|account|bank|transfer", least=0.5),
    Kind("ssn", "\\b[0-9]{3}-[0-9]{2}-[0-9]{4}\\b", _always, 0.3, "\\bssn\\b|social security|tax id", least=0.5),
)


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal_data``: an array of (kind, start, end, score, value), by kind as declared, then start.

    Positions count code points, ends are exclusive. A context word within 48 characters raises the score by
    0.3 (at most 1), a doubtful one lowers it by 0.3. Null and empty texts give an empty array. Rows are
    handled one by one: ties, repeated rows and other columns have no effect, and an existing column
    ``personal_data`` is replaced.
    """
    docs = docs.withColumns({f"__{k.name}": locate(whole_text(text), k.pattern) for k in kinds})

    def judged(k: Kind) -> Column:
        def score(s: Column) -> Column:
            near = F.lower(F.concat_ws(" ", s["before"], s["after"]))
            shift = F.when(near.rlike(k.supports), 0.3).otherwise(0.0) - F.when(near.rlike(k.doubts), 0.3).otherwise(0.0)
            return F.least(F.lit(1.0), F.round(F.lit(k.score) + shift, 2))

        valid = F.filter(F.col(f"__{k.name}"), lambda s: k.valid(s["value"]))
        scored = F.transform(valid, lambda s: F.struct(
            F.lit(k.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score(s).alias("score"),
            s["value"].alias("value")))
        return F.filter(scored, lambda s: s["score"] >= k.least)

    return (docs.withColumn("personal_data", F.concat(*[judged(k) for k in kinds]))
            .drop(*[f"__{k.name}" for k in kinds]))
