"""Production settings for the predefined corpus queries and the corpus pipeline."""

import os
from pathlib import Path

from airshed.llm.bpe import Tokenizer
from airshed.llm.budgets import WILDCARD, Domain, Recipe
from airshed.llm.line_dedup import LineRules
from airshed.llm.url_filter import ALLOW, BLOCK

URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)

LINE_RULES = LineRules(min_chars=40, min_documents=5, newest_first=True)

# Web crawl data gets half of the mix regardless of its size, and lower-resource languages are upsampled relative to
# English.
RECIPE = Recipe(
    domains={
        "web": Domain(
            5, {"src0": 3, **{f"src{index}": 1 for index in range(1, 10)}, WILDCARD: 1}
        ),
        "news": Domain(3, {f"src{index}": 1 for index in range(10, 16)}),
        "books": Domain(2, {f"src{index}": 1 for index in range(16, 20)}),
    },
    languages={"en": 8, "de": 4, "fr": 4, "es": 4, WILDCARD: 1},
    corpus_share=0.8,
    max_epochs=2,
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``VOCABULARY_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return Tokenizer.load(Path(tokenizer_dir, VOCABULARY_FILE))
