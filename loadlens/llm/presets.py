"""Settings shared by the corpus queries and the corpus pipeline."""

from loadlens.llm.mixing import MixConfig

# File names in the public vocabulary directory, and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
LANGUAGE_VOCAB_FILE = "piece_bpe_32k.model"

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2, draws=16)
