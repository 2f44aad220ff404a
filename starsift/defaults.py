"""Default business settings, which callers can override."""

DEFAULT_SOURCE = "Google Play"
GENERAL_THEME = "General Feedback"
ACCESS_THEME = "Account Access Issues"
REQUEST_THEME = "Feature Requests"

# Minimum number of clean reviews for a bank to be included in comparisons.
MIN_REVIEWS_PER_BANK = 400
# Reviews collected per app per run; above the minimum because cleaning removes about a quarter.
QUOTA_PER_APP = 550

# Null markers and non-ISO date formats commonly written by spreadsheets and data tools.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "None",
    "NULL",
    "null",
)
DATE_FORMATS = ("MM/DD/YYYY", "YYYY/MM/DD")

# Standard banking themes and their trigger keywords. Ties go to the theme listed first.
THEME_KEYWORDS = {
    "Account Access Issues": [
        "login",
        "log in",
        "sign in",
        "password",
        "pin",
        "otp",
        "verification",
        "locked",
        "block",
        "access",
        "register",
        "account open",
        "biometric",
        "fingerprint",
        "face id",
    ],
    "Transaction Performance": [
        "slow",
        "loading",
        "transfer",
        "transaction",
        "delay",
        "pending",
        "timeout",
        "crash",
        "freeze",
        "hang",
        "stuck",
        "failed",
        "error",
        "payment",
        "send money",
        "withdraw",
    ],
    "UI & Design": [
        "ui",
        "interface",
        "design",
        "layout",
        "easy",
        "simple",
        "navigate",
        "user friendly",
        "look",
        "screen",
        "update",
        "version",
    ],
    "Customer Support": [
        "support",
        "customer service",
        "call",
        "branch",
        "help",
        "response",
        "complaint",
        "resolve",
        "contact",
        "agent",
    ],
    "Feature Requests": [
        "feature",
        "add",
        "need",
        "want",
        "wish",
        "budget",
        "loan",
        "saving",
        "notification",
        "alert",
        "dark mode",
        "language",
        "amharic",
        "fingerprint",
        "qr",
        "bill pay",
        "airtime",
    ],
}

# English words that boost, dampen or negate the sentiment of a following word.
MODIFIER_WORDS = {
    "boost": [
        "absolutely",
        "completely",
        "especially",
        "extremely",
        "highly",
        "incredibly",
        "really",
        "so",
        "totally",
        "truly",
        "utterly",
        "very",
    ],
    "dampen": [
        "almost",
        "barely",
        "hardly",
        "kinda",
        "less",
        "partly",
        "slightly",
        "somewhat",
    ],
    "negate": [
        "aren't",
        "can't",
        "cannot",
        "cant",
        "couldn't",
        "didn't",
        "didnt",
        "doesn't",
        "doesnt",
        "don't",
        "dont",
        "isn't",
        "neither",
        "never",
        "no",
        "nor",
        "not",
        "nothing",
        "wasn't",
        "without",
        "won't",
        "wont",
        "wouldn't",
    ],
}

# Valences of idioms and emoji in reviews. A valence of 0 excludes the idiom's words from scoring.
IDIOM_VALENCES = {
    "fed up": -2.2,
    "not working": -2,
    "still no": -1,
    "still no option": -1.5,
    "would like": 0,
    "at once": 1,
    "expires at once": -1.5,
    "👍": 2,
    "❤": 3,
    "👎": -2,
    "😡": -3,
}
