"""Default values for job parameters."""

# The cohort that the site is built for: a registry (ROR) id, its institution and a research field.
ROR_PATTERN = "0ul7k2m45"
INSTITUTION_ID = "I1000"
FIELD_ID = "C1000"

# Publication years. All bounds are inclusive.
LONG_EXTRACT_SINCE = 2014
SHORT_EXTRACT_SINCE = 2019
RECENT_YEARS = 5
TEN_YEAR_START = 2016
TEN_YEAR_END = 2025
PUBLISHED_START = 2019
PUBLISHED_END = 2024

# Papers by larger teams are a weak signal of collaboration and would dominate a network.
MAX_AUTHORS = 60
SUGGESTED_TEAM_CAPS = (20, 50, 60, 100)
MAX_INSTITUTIONS = 20

# Limits on how much data the browser loads at once.
CITATION_OVERVIEW_SIZE = 500
COAUTHOR_OVERVIEW_SIZE = 1000
MAX_PART_BYTES = 24 * 2**20
SMALL_PART_BYTES = 256 * 2**10
MAX_ANIMATED_NODES = 2000

# The titles of the website's documents.
DASHBOARD_TITLE = "Paper dashboard"
DISTRIBUTION_TITLE = "Patent citations per paper"
YEARLY_HISTOGRAMS_TITLE = "Patent citations per paper, by year"
COAUTHOR_NETWORK_TITLE = "Co-authorship network"
