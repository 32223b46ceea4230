"""Default job parameters for the standard searches."""

TITLE_KEYWORD = "finance"
EMAIL_KEYWORD = "bob"
TECHNOLOGY = "Accela"
POPULATION_ABOVE = 10000.0
CUSTOMER = "CustomerA"
