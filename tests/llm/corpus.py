"""Small tables for the corpus tests. All texts are made up for the tests."""

import random

from tokenizers import Tokenizer

from tillsight.llm.tokens import get_vocabulary_path
from tillsight.sources.tables import create_small_table

TEXT_SCHEMA = {"doc_id": "long", "text": "string"}
DOCUMENT_SCHEMA = {
    **TEXT_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
VECTOR_SCHEMA = {"vec_id": "long", "embedding": "array<double>"}
SYLLABLES = {
    "north": ["sk", "vin", "ter", "fjo", "rd", "hå", "ull", "en", "øy"],
    "south": ["ma", "ri", "po", "sa", "lu", "ña", "ción", "de", "que"],
    "east": ["жи", "ва", "ко", "ль", "но", "ст", "ра", "ми"],
    "unseen": ["bx", "zw", "gh", "wz", "xg", "ĝ", "ŵb"],
}

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "_salt _stretch _carried block cell draw entry epoch key node number payload rank row row_key "
    "score shard size source_key start text_key tier times verdict weight"
).split()


def create_df(spark, records, schema, num_partitions=3):
    return create_small_table(spark, records, schema).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def generate_text(seed, num_words, language="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_token_ids(vocabulary, texts, eos_id):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
