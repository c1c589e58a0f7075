"""Production settings shared by the named queries and the corpus pipeline."""

import os
from pathlib import Path

from shelfwatch.llm.mixing import VOCABULARY_TOPIC, FixedShares, TemperedShares
from shelfwatch.llm.url_filter import UrlRule

N_SHARDS = 16
SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
VECTOR_SCALE = 1_024
QUERY_STRIDE = 100
N_NEIGHBOURS = 10
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 7 <=> 2"

# Predict junk first so that the toxicity model can condition on whether the text is prose.
TOXICITY_CHAIN = {"junk": "1 - quality", "toxic": "toxic"}

# Downweight large sources and topics. Languages other than these four share the remaining 5%.
MIX_TARGETS = {
    "source": TemperedShares(0.5),
    "lang": FixedShares({"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11}),
    VOCABULARY_TOPIC: TemperedShares(0.7),
}
MIX_SAMPLE_FRACTION = 0.6

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE
) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return Path(directory, name)
