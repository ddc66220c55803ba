"""Canonical Silver labels and their keyword matching rules, shared by all portals."""

REMOTE, HYBRID, OFFICE, MOBILE = MODES = ("Remote", "Hybrid", "Office", "Mobile")

B2B = "B2B"
EMPLOYMENT = "UoP"
MANDATE = "Umowa zlecenie"
SPECIFIC_TASK = "Umowa o dzieło"
INTERNSHIP = "Umowa o staż"
SUBSTITUTION = "Umowa na zastępstwo"
ANY_CONTRACT = "Any"

HOURLY, DAILY, MONTHLY, ANNUALLY = PERIODS = ("HOURLY", "DAILY", "MONTHLY", "ANNUALLY")
NET, GROSS = "NETTO", "BRUTTO"
HOME_CURRENCY = "PLN"

REQUIRED, OPTIONAL = 1, 2

# Seniority levels and their keywords, in order of precedence.
LEVEL_RULES = {
    "Trainee": ("trainee", "praktykant", "stażyst", "asystent", "assistant"),
    "Junior": ("junior", "młodszy", "młodsza"),
    "Senior": ("senior", "starszy", "starsza"),
    "Expert": ("expert", "ekspert"),
    "Mid": ("mid", "regular", "specialist", "specjalista", "specjalistka"),
    "Lead": ("team manager", "lead", "head"),
    "Manager": (
        "manager",
        "kierownik",
        "kierowniczka",
        "koordynator",
        "menedżer",
        "supervisor",
        "c-level",
    ),
    "Director": ("director", "dyrektor", "executive"),
}

# Offer contract types and their keywords, in order of precedence.
CONTRACT_RULES = {
    B2B: ("b2b",),
    EMPLOYMENT: ("umow%pracę", "contract of employ", "permanent", "uop"),
    MANDATE: ("zlecen", "mandate"),
    SPECIFIC_TASK: ("dzieło", "specific-task"),
    INTERNSHIP: ("staż", "praktyk", "internship", "apprenticeship"),
    SUBSTITUTION: ("zastępstwo", "temporary", "substitution"),
}

# Work schedules and their keywords, in order of precedence.
SCHEDULE_RULES = {
    "Pełny etat": ("full", "pełny"),
    "Część etatu": ("part", "część"),
    "Zlecenie / Freelance": ("freelance",),
    "Praca tymczasowa": ("additional", "temporary", "dodatkow", "tymczasow"),
    "Staż": ("internship", "practice"),
}

# Map Silver work modes and requirement types to their Polish dimension member names.
MODE_MEMBERS = {
    REMOTE: "Zdalnie",
    HYBRID: "Hybrydowo",
    OFFICE: "Biuro",
    MOBILE: "W terenie",
}
REQUIREMENT_TYPE_MEMBERS = {REQUIRED: "wymagane", OPTIONAL: "opcjonalne"}
