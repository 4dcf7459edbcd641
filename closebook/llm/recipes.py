"""Production settings for the operators that need a model or a vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.llm.corpus import Corpus
from closebook.llm.packing import HarmonicPacker, pack_documents
from closebook.llm.quality import score_quality, train_quality
from closebook.llm.tokenizing import resolve_tokenizer_path
from closebook.llm.toxicity import contains_any_word, score_toxicity, train_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# Seed words that assign categories to documents labeled toxic. Used only for training.
INSULTS = ("clown", "dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid")
CONTEMPT = (
    "disgusting",
    "filth",
    "garbage",
    "pathetic",
    "scum",
    "trash",
    "vermin",
    "worthless",
)


def with_quality(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """Train on the corpus labels and score ``docs``, using source as host and language as path."""
    model = train_quality(corpus.documents, corpus.labels)
    return score_quality(docs, model, host=col("source"), path=col("lang"))


def with_toxicity(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """Score ``docs`` with a classifier chain: insult, then contempt, then overall toxicity."""
    is_toxic = col("toxic") == 1
    categories = {
        "insult": is_toxic & contains_any_word(INSULTS),
        "contempt": is_toxic & contains_any_word(CONTEMPT),
        "toxic": is_toxic,
    }
    chain = train_toxicity(
        corpus.documents, corpus.labels.select("doc_id", "toxic"), categories
    )
    return score_toxicity(docs, chain)


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and pack them into training sequences, returning one row per piece."""
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs, tokenizer, END_OF_DOCUMENT, HarmonicPacker(SEQUENCE_TOKENS)
    )
