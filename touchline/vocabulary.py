"""Match data column names and constants shared by all pipeline stages."""

MATCH_MINUTES = 90
HALF_TIME = 45
ALL_MINUTES = tuple(range(1, MATCH_MINUTES + 1))

# The minutes at which models are validated and compared.
QUARTER_HOURS = (15, 30, 45, 60, 75)

# The country whose league is extracted by default.
DEFAULT_COUNTRY_ID = 1729

# The match columns that hold XML event logs.
LOG_COLUMNS = (
    "goal",
    "shoton",
    "shotoff",
    "foulcommit",
    "card",
    "cross",
    "corner",
    "possession",
)

# The match columns that hold the starting players' IDs.
LINEUP_SLOTS = tuple(
    f"{side}_player_{slot}" for side in ("home", "away") for slot in range(1, 12)
)

# Sides and event types in the order in which models expect them. ``card`` means a red card.
SIDES = ("Away", "Home")
MODELLED_TYPES = (
    "card",
    "card_y",
    "corner",
    "cross",
    "foulcommit",
    "goal",
    "shotoff",
    "shoton",
)
MODELLED_SERIES = tuple(
    f"{side}_{event_type}" for side in SIDES for event_type in MODELLED_TYPES
)
STRENGTH_COLUMNS = ("home_team_strength", "away_team_strength")

# Match outcomes from the home team's perspective, and their probability columns.
LOSS, DRAW, WIN = OUTCOMES = (-1, 0, 1)
OUTCOME_NAMES = ("loss", "draw", "win")
PROBABILITY_COLUMNS = ("prob_loss", "prob_draw", "prob_win")

# Variance of the noise on a match's latent score. It sets the scale of all weights and cutoffs.
NOISE_VARIANCE = 200.0

# Lower and upper quantiles of an equal-tailed 95% interval.
INTERVAL_QUANTILES = {"lo": 0.025, "hi": 0.975}
