"""Default settings shared by the corpus reports and the corpus pipeline."""

# Weights are assigned to sources round-robin. The total budget is 150% of the corpus word count,
# and each source is used at most twice.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2

# Tokenizer and end-of-document token ID for the token store.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

TOXICITY_THRESHOLD = 0.7

# Tokenizer for the token count and BPE round-trip reports.
BYTE_BPE_FILE = "byte_bpe_50k.json"

COLLOCATIONS_PER_LANGUAGE = 2000
