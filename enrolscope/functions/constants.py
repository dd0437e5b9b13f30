"""Fixed vocabularies of the service data.

These values define what counts as a valid state and how common
misspellings in the extracts map to canonical names.
"""

# The 36 canonical state and union-territory names accepted in the facts.
CANONICAL_STATES = (
    "Andhra Pradesh", "Arunachal Pradesh", "Assam", "Bihar", "Chhattisgarh", "Delhi", "Goa",
    "Gujarat", "Haryana", "Himachal Pradesh", "Jharkhand", "Karnataka", "Kerala", "Ladakh",
    "Lakshadweep", "Madhya Pradesh", "Maharashtra", "Manipur", "Meghalaya", "Mizoram",
    "Nagaland", "Odisha", "Punjab", "Rajasthan", "Sikkim", "Tamil Nadu", "Telangana", "Tripura",
    "Uttar Pradesh", "Uttarakhand", "West Bengal", "Chandigarh", "Jammu And Kashmir",
    "Andaman And Nicobar Islands", "Puducherry", "Dadra And Nagar Haveli And Daman And Diu",
)

# Exact, case-sensitive spellings found in the extracts and the canonical name each stands for.
# They are applied after white space is collapsed and before title-casing.
STATE_ALIASES = {
    "WEST BENGAL": "West Bengal",
    "WESTBENGAL": "West Bengal",
    "Westbengal": "West Bengal",
    "West bengal": "West Bengal",
    "West Bangal": "West Bengal",
    "West Bengli": "West Bengal",
    "Orissa": "Odisha",
    "ODISHA": "Odisha",
    "odisha": "Odisha",
    "Tamilnadu": "Tamil Nadu",
    "Jammu & Kashmir": "Jammu And Kashmir",
    "Jammu and Kashmir": "Jammu And Kashmir",
    "Pondicherry": "Puducherry",
    "Pondi": "Puducherry",
    "Telengana": "Telangana",
    "Chattisgarh": "Chhattisgarh",
    "Rajastan": "Rajasthan",
}

# State names as the state boundary map spells them, where that differs from the canonical name.
STATE_GEO_NAMES = {
    "Andaman And Nicobar Islands": "Andaman and Nicobar",
    "Jammu And Kashmir": "Jammu and Kashmir",
    "Dadra And Nagar Haveli And Daman And Diu": "Dadra and Nagar Haveli and Daman and Diu",
}

AREA_URBAN = "Urban"
AREA_RURAL = "Rural"
AREA_UNKNOWN = "Unknown"
