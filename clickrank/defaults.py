"""Default parameters shared by several recommenders. Timestamps are in epoch seconds."""

HOUR = 3600
DAY = 24 * HOUR

# Read events are assigned to calendar days in the readers' time zone, UTC+8.
UTC_OFFSET = 8 * HOUR

# Train/test split at 2014-03-20 23:59 UTC+8. Earlier reads are used for training, the rest for testing.
SPLIT_TIME = 1395331140

# An article is eligible for recommendation while its age is below this limit.
FRESH_WINDOW = 5 * DAY

# A slate has five slots, two of which are reserved for the previous day's most-read articles.
SLATE_SIZE = 5
HOT_SLOTS = 2

# Dimension of the vectors in the article vector store.
VECTOR_SIZE = 8

# Scores are rounded to this many decimals for comparison, so floating-point summation order cannot affect ties.
SCORE_DECIMALS = 9

SEED = 42

# A lexicon or vocabulary is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
