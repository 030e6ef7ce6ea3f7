"""Default vocabularies, rules and thresholds of the cleaners.

Every table here is a parameter default: callers can pass their own, or resolve
against a dimension table with the lookup operators.
"""

from __future__ import annotations

# Canonical SKUs of the built-in catalog; each also matches its spelling without hyphens.
DEFAULT_SKUS = ("VM-STD-2", "VM-STD-4", "VM-STD-8", "VM-PREM-4", "VM-BASIC-2")


def sku_aliases(skus=DEFAULT_SKUS) -> dict[str, str]:
    """Normalised spelling -> canonical SKU for a list of canonical codes."""
    out: dict[str, str] = {}
    for s in skus:
        out[s] = s
        out[s.replace("-", "")] = s
    return out


# Seconds per time unit (lower-cased unit text); any other unit counts as seconds.
UNIT_SECONDS = {
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "min": 60, "minute": 60, "minutes": 60,
    "hr": 3600, "hrs": 3600, "hour": 3600, "hours": 3600,
}

# Region spellings (upper case, single spaces) -> region slug.
REGION_ALIASES = {
    "AP-SOUTH-1": "ap-south-1", "AP_SOUTH_1": "ap-south-1", "AP SOUTH 1": "ap-south-1",
    "AP-SOUTH1": "ap-south-1", "ASIA PACIFIC (MUMBAI)": "ap-south-1",
    "US-EAST-1": "us-east-1", "US_EAST_1": "us-east-1", "US EAST 1": "us-east-1",
    "USEAST1": "us-east-1", "UNITED STATES EAST": "us-east-1",
    "EU-CENTRAL-1": "eu-central-1", "EU_CENTRAL_1": "eu-central-1", "EUCENTRAL1": "eu-central-1",
    "EU CENTRAL": "eu-central-1", "EU-CENTRAL1": "eu-central-1",
    "CA-CENTRAL-1": "ca-central-1", "CA-CENTRAL": "ca-central-1", "CA_CENTRAL_1": "ca-central-1",
    "CANADA CENTRAL": "ca-central-1", "CA CENTRAL 1": "ca-central-1",
    "AP-SOUTHEAST-1": "ap-southeast-1", "AP_SOUTHEAST_1": "ap-southeast-1",
    "AP-SE-1": "ap-southeast-1", "SINGAPORE": "ap-southeast-1",
}

# Currency: ordered substring rules over the upper-cased text; the first hit wins.
CURRENCY_RULES = (
    (("USD", "DOLLAR", "$"), "USD"),
    (("INR", "₹", "RUPEE"), "INR"),
    (("EUR", "€"), "EUR"),
)

# Currencies converted with the row's own exchange rate.
CONVERTED_CURRENCIES = ("USD", "EUR", "GBP")

# Pricing type: ordered substring rules after deleting hyphens and underscores.
PRICING_RULES = (
    (("ONDEMAND", "OD", "ONDEM"), "ON_DEMAND"),
    (("RESERVED", "RESERVE", "RI"), "RESERVED"),
    (("SPOT", "PREEMPTIBLE"), "SPOT"),
)

# Environment tag: whole upper-cased value -> environment.
ENV_ALIASES = {
    "PROD": "PROD", "PRODUCTION": "PROD",
    "DEV": "DEV", "DEVELOPMENT": "DEV",
    "STAGING": "STAGING", "STAGE": "STAGING",
    "TEST": "TEST", "TESTING": "TEST", "QA": "TEST",
}

# Resource kinds accepted in RES-<kind>-<id>.
RESOURCE_KINDS = ("VM", "DB", "FUNC", "K8S", "LB", "CDN", "ML", "GPU")

# Department key (upper case, spaces and hyphens as underscores) -> department.
DEPARTMENT_ALIASES = {
    "ENGINEERING": "ENGINEERING", "ENG": "ENGINEERING",
    "FINANCE": "FINANCE", "FIN": "FINANCE",
    "DATA_SCIENCE": "DATA_SCIENCE", "DS": "DATA_SCIENCE",
    "OPS": "OPS", "OPERATIONS": "OPS",
    "PRODUCT": "PRODUCT", "PROD": "PRODUCT",
}

# Project key (upper case, underscores and spaces as hyphens) -> project.
PROJECT_ALIASES = {
    "ALPHA": "PROJ-ALPHA", "PROJ-ALPHA": "PROJ-ALPHA",
    "BETA": "PROJ-BETA", "PROJ-BETA": "PROJ-BETA",
    "DELTA": "PROJ-DELTA", "PROJ-DELTA": "PROJ-DELTA",
}

# SLA marker values read as true (upper-cased, trimmed).
SLA_TRUE = ("YES", "Y", "TRUE", "T", "1")

# Surnames watched by the privacy audit, matched case-sensitively.
WATCHED_SURNAMES = ("Gupta", "Sharma", "Park")

UNALLOCATED = "UNALLOCATED"
UNTAGGED = "UNTAGGED"
UNKNOWN = "UNKNOWN"

IDLE_THRESHOLD_SECONDS = 300
ANOMALY_Z = 3.0
LARGE_SKEW_SECONDS = 60.0
