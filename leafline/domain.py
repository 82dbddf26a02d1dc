"""Domain constants: health classes, crops, measured variables and their limits."""

# Plant-health classes. The position is the class id and the index into every array of scores.
HEALTH_CLASSES = (
    "Healthy",
    "Water Stress",
    "Nitrogen Deficiency",
    "Phosphorus Deficiency",
    "Potassium Deficiency",
    "Temperature Stress",
    "pH Imbalance",
)
N_CLASSES = len(HEALTH_CLASSES)
CLASS_FOLDERS = tuple(name.replace(" ", "_") for name in HEALTH_CLASSES)

# Crops that an operator can choose, in menu order. The first is the default for new trays.
CROPS = (
    "rice",
    "maize",
    "chickpea",
    "kidneybeans",
    "pigeonpeas",
    "mothbeans",
    "mungbean",
    "blackgram",
    "lentil",
    "pomegranate",
    "banana",
    "mango",
    "grapes",
    "watermelon",
    "muskmelon",
    "apple",
    "orange",
    "papaya",
    "coconut",
    "cotton",
    "jute",
    "coffee",
)

# Inclusive ranges of viable growing conditions. Set-points stay within these bounds.
GROWING_LIMITS = {
    "temperature": (18, 35),
    "humidity": (40, 90),
    "ph": (5.5, 7.5),
    "n": (20, 180),
    "p": (10, 120),
    "k": (20, 180),
}
GROWING_CONDITIONS = tuple(GROWING_LIMITS)

# Inclusive ranges that the sensors can report. Out-of-range values are fault codes or line noise.
VALID_RANGES = {
    "temperature": (-40, 80),
    "humidity": (0, 100),
    "ph": (0, 14),
    "n": (0, 1999),
    "p": (0, 1999),
    "k": (0, 1999),
    "moisture": (0, 100),
    "soil_temp": (-40, 80),
    "conductivity": (0, 20000),
    "lux": (1, 65535),
    "air_quality": (0, 4095),
    "water_level": (0, 4095),
}
MEASUREMENTS = tuple(VALID_RANGES)

# Serial messages and dashboard documents use uppercase keys for the three nutrients.
JSON_NAMES = {name: name for name in MEASUREMENTS} | {"n": "N", "p": "P", "k": "K"}

# Every tray is diagnosed once per cycle.
CYCLE_SECONDS = 30

# Target and feature columns of the crop samples.
CROP_TARGET = "label"
CROP_CATEGORICAL_FEATURES = ("soil_type", "water_source_type", "growth_stage")
CROP_NUMERIC_FEATURES = (*GROWING_CONDITIONS, "rainfall", "sunlight")

# Dimensions of an image embedding and of its contrastive projection.
EMBEDDING_SIZE = 576
PROJECTION_SIZE = 128

# Hyperparameters shared by the training jobs and the jobs that audit their output.
BATCH_SIZE = 8
CONTRASTIVE_TEMPERATURE = 0.5
HEAD_WEIGHTS = {"cls": 0.4, "fused": 0.5, "intensity": 0.1}
INTENSITY_TARGET = 0.5

# Default random seed for shuffling, splitting and initialisation.
SEED = 42
