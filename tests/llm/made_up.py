"""Synthetic test documents. All words, noise and corrupted text are artificial."""

import random
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ru", "se", "no", "pa", "li", "vo", "de", "gu", "za"],
    "bb": [
        "sch",
        "üng",
        "keit",
        "ber",
        "ach",
        "tz",
        "ö",
        "pf",
        "lich",
        "ein",
        "ß",
        "hör",
    ],
    "cc": ["да", "жи", "ро", "лу", "ме", "сты", "ча", "во", "ник", "ю", "щё", "пра"],
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "\t\v\f\r",
    "x",
    "X y",
    "12 345 !?",
    "a\0b c\x1cd e\x85f g\xa0h i j k l",
    "É店🙂 é店🙂 İß ǅ ｚ ﬁ",
    "  two  spaces \r\n and a line end\n",
    "<s> </s> <unk> ▁ ▁▁ <0x41> �",
    "ab " * 300,
    "z" * 700,
    "# * $ % & | < > " * 30,
)


class Doc(NamedTuple):
    """A row of the documents table."""

    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def table(docs: Iterable[Doc]) -> pa.Table:
    """Convert documents to an Arrow table, adding the ``n_chars`` column."""
    rows = [
        doc._asdict() | {"n_chars": None if doc.text is None else len(doc.text)}
        for doc in docs
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def to_dataframe(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Convert documents to a DataFrame."""
    return spark.createDataFrame(table(docs))


def make_numbered_docs(texts: Iterable[str | None]) -> list[Doc]:
    """Create documents with sequential IDs starting at 0."""
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


class TextGenerator:
    """Generates random text in three synthetic languages."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int, lang: str = "aa") -> list[str]:
        """Generate words of one to four syllables, so that some are common and most are rare."""
        return [
            "".join(self.random.choices(SYLLABLES[lang], k=self.random.randint(1, 4)))
            for _ in range(count)
        ]

    def prose(self, num_lines: int = 4, lang: str = "aa") -> str:
        """Generate text with 15 to 30 words per line."""
        return "\n".join(
            " ".join(self.words(self.random.randint(15, 30), lang))
            for _ in range(num_lines)
        )

    def edited(self, text: str, num_edits: int = 1) -> str:
        """Apply up to ``num_edits`` random word substitutions, insertions or deletions to the text."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words) + 1)
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def make_adversarial_documents() -> list[Doc]:
    """Generate documents that exercise edge cases.

    Covers unusual texts, a very long text, exact, near and substring duplicates, source skew, nulls in every
    column, and duplicate rows.
    """
    generator = TextGenerator(seed=2)
    choice = generator.random.choice
    docs = make_numbered_docs(EDGE_CASE_TEXTS * 2)
    for doc_id in range(100, 220):
        lang = choice(list(SYLLABLES))
        source = choice(["hot"] * 4 + ["", "Z", "é", "🙂", "ｚ", None])
        docs.append(
            Doc(
                doc_id,
                generator.prose(choice([1, 3, 6]), lang),
                choice([lang] * 9 + [None]),
                source,
            )
        )
    original = generator.prose(12)
    passage = generator.prose(3)
    docs += [Doc(doc_id, original) for doc_id in range(300, 340)]
    docs += [Doc(doc_id, generator.edited(original)) for doc_id in range(400, 420)]
    docs += [
        Doc(doc_id, f"{generator.prose(1)} {passage} {generator.prose(1)}")
        for doc_id in range(500, 510)
    ]
    docs += [
        Doc(-(2**63), original.replace(" ", "  ")),
        Doc(2**62, " ".join(generator.words(40_000))),
    ]
    docs += [
        Doc(None, original, None, None),
        Doc(100, generator.prose()),
        *[Doc(600, generator.prose())] * 3,
    ]
    generator.random.shuffle(docs)
    return docs
