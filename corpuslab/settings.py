"""Default experiment settings. Functions that use a setting expose it as a parameter."""

# Languages that each get a cleaned dataset, and the language used by single-language jobs.
LANGUAGES = ("en", "ru", "fr", "de")
MAIN_LANGUAGE = "en"

# Label 1 marks a post that reports a side effect.
CLASSES = (0, 1)
N_CLASSES = len(CLASSES)
# Post types, in label order for post type classification.
POST_TYPES = ("short post", "forum post", "review", "question")

# Columns of a raw corpus that describe the delivery rather than the post.
METADATA_COLUMNS = ("id", "file_name", "origin", "type", "split")
RAW_COLUMNS = (*METADATA_COLUMNS, "language", "text", "label")

# Splitting and training.
SEED = 20
VALIDATION_FRACTION = 0.2
MAX_TOKENS = 256
EPOCHS = 3
BATCH_SIZE = 16
LOG_STEPS = 100
SAVE_STEPS = 1000
WEIGHT_DECAY = 0.01
MAX_RETAINED_CHECKPOINTS = 5
EVALUATION_STEP = 2000

# Sizes of reports and charts.
HEAD_ROWS = 20
SAMPLES_PER_CLASS = 10
TOP_TOKENS = 20
TOP_MODELS = 12
HARDEST_EXAMPLES = 20
LABEL_BINS = 30
TEXT_LENGTH_BINS = 50
WORD_LENGTH_BINS = 30
DENSITY_POINTS = 200
BOOTSTRAP_RESAMPLES = 1000
