"""Column names, feature sets and seeds shared by the solubility study's jobs."""

KEY = "row_id"
TARGET = "log_s"
SEED = 42
REPEAT_SEEDS = tuple(range(25))

EARLY_FEATURES = ("molwt", "logp", "tpsa", "hbd", "hba", "rotb")
CORE_DESCRIPTORS = ("molwt", "logp", "tpsa", "rotb", "aroprop")
ADDED_DESCRIPTORS = (
    "hbd",
    "hba",
    "ring_count",
    "fraction_csp3",
    "heavy_atoms",
    "bertz_ct",
)
EXPANDED_DESCRIPTORS = (*CORE_DESCRIPTORS, *ADDED_DESCRIPTORS)
FINAL_FEATURES = (*CORE_DESCRIPTORS, "hba", "bertz_ct")
FEATURE_SETS = {
    "early": EARLY_FEATURES,
    "core": CORE_DESCRIPTORS,
    "final": FINAL_FEATURES,
    "expanded": EXPANDED_DESCRIPTORS,
}

# The descriptors with the highest feature importance in the tuned forest.
TOP_FEATURES = ("logp", "bertz_ct", "molwt")

# Bin edges for breaking errors down by molecule size, complexity and measured solubility.
SIZE_EDGES = (0, 20, 40, 60, 80, 200)
COMPLEXITY_EDGES = (0, 500, 1000, 1500, 2500, 6000)
SOLUBILITY_EDGES = (-20, -10, -8, -6, -4, -2, 0, 5)

RESIDUAL_BINS = 30
