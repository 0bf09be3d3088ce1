"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns (with different casing or types), plus one that needs quoting.
CONFLICTING_COLUMNS = "n_words SIZE key fields spans row id block overlap Fingerprint grade plan a.b".split()

_VOCABULARY = "the of Anchor bay CARGO dock été fjord größe hull ice".split()
_VOCABULARY += "港口 keel 🚢 mast naïve oar, pier. quay's".split()
_SEPARATORS = [" "] * 8 + ["\n", "\t", "  ", "\r\n", "\v", "\f"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\xa0 \N{EM SPACE}\x1c\x85",
    "a\x00b " * 30,
    "İSTANBUL ẞ \N{KELVIN SIGN} " * 9,
]
EDGE_CASE_TEXTS += ["🚢" * 40]


def create_documents_df(spark, rows, partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('kept', '{name}') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_text(rng, n_words, vocabulary=_VOCABULARY):
    return "".join(
        rng.choice(vocabulary) + rng.choice(_SEPARATORS) for _ in range(n_words)
    )


def generate_random_words(rng, n_words):
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(_VOCABULARY)
    return " ".join(words)


def generate_corpus_with_duplicates(seed, n_docs=120):
    """Generate (doc_id, text) rows with exact and near duplicates, shared passages and periodic texts.

    The corpus also includes edge-case texts, null and duplicate ids, and duplicate rows.
    """
    rng = random.Random(seed)
    passages = [generate_text(rng, n_words) for n_words in (9, 19, 20, 21, 60, 200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 700,
        "la " * 25,
        "tra la la " * 150,
        "a" * 900,
        "a" * 50,
        "a" * 49,
    ]
    while len(texts) < n_docs:
        new_text = (
            generate_text(rng, rng.randint(0, 40))
            + rng.choice(passages)
            + generate_text(rng, rng.randint(0, 40))
        )
        existing_text = rng.choice(texts) or new_text
        texts.append(
            rng.choice(
                [
                    new_text,
                    new_text,
                    generate_text(rng, 80),
                    existing_text,
                    apply_random_edits(rng, existing_text, 2),
                    new_text + new_text,
                ]
            )
        )
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        *rows[:6],
        (rows[7][0], rows[8][1]),
        (None, passages[5]),
        (None, "x" * 60),
        (None, "x" * 60),
    ]


def tokenize_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def id_order(doc_id):
    return float("inf") if doc_id is None else doc_id
