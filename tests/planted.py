"""Synthetic feeds with planted patterns for the models to learn, mixed with edge-case rows."""

from random import Random
from string import ascii_lowercase

from tests.awkward import generate_edge_case_feeds

_DEPARTMENT_BY_KEYWORD = {
    "budget": "Finance",
    "audit": "Finance",
    "tree": "Parks",
    "patrol": "Police",
}


def generate_planted_feeds(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    feeds = generate_edge_case_feeds()
    for i in range(900):
        _add_entity(feeds, rng, f"E{i}")
    for i in range(1000, 7000):
        _add_contact(feeds, rng, str(i))
    return feeds


def _add_entity(feeds: dict, rng: Random, place_id: str) -> None:
    """Add a place with products specific to one of six segments; the customer targets two."""
    segment = rng.randrange(6)
    place_key = {"place_id": place_id}
    feeds["places"].append(
        {**place_key, "pop_estimate_2022": str(rng.randrange(10**5))}
    )
    for product in rng.sample(range(8), 5):
        name = f"Product {segment}.{product}"
        feeds["techstacks"].append(
            {**place_key, "tech_id": rng.randrange(1000), "name": name}
        )
    if rng.random() < (0.7 if segment < 2 else 0.1):
        account = {"customer_id": "CustomerA", "external_crm_id": place_id}
        feeds["customer_mappings"].append({**place_key, **account})


def _add_contact(feeds: dict, rng: Random, contact_id: str) -> None:
    """Add a contact whose title keyword sets the department; invalid emails usually fail to sync."""
    keyword = rng.choice(list(_DEPARTMENT_BY_KEYWORD))
    has_invalid_email = rng.random() < 0.2
    contact = {
        "title": f"{keyword} officer {rng.randrange(2000)}",
        "department": _DEPARTMENT_BY_KEYWORD[keyword],
        "emails": "broken" if has_invalid_email else f"user{contact_id}@a.example",
    }
    sync_status = {
        "customer_id": rng.choice("XY"),
        "synced_status": (
            "failed"
            if rng.random() < (0.8 if has_invalid_email else 0.05)
            else "synced"
        ),
        "last_synced_at": f"2024-0{rng.randrange(3, 6)}-15",
    }
    feeds["contacts"].append({"contact_id": contact_id, **contact})
    feeds["contact_sync_status"].append({"contact_id": contact_id, **sync_status})


class SyntheticContactGenerator:
    """Generate synthetic contacts and perturbed duplicates that record linkage must match."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.first_names = [self.word() for _ in range(40)]
        self.last_names = [self.word() for _ in range(400)]

    def word(self) -> str:
        return "".join(self.random.choices(ascii_lowercase, k=7))

    def job(self) -> dict:
        place_index = self.random.randrange(30)
        uses_shared_phone = self.random.random() < 0.3
        phone = (
            5550000 + place_index
            if uses_shared_phone
            else self.random.randrange(5560000, 9990000)
        )
        return {
            "place_id": f"P{place_index}",
            "phone": str(phone),
            "emails": f"{self.word()}@a.example",
        }

    def person(self, contact_id: str) -> dict:
        return {
            "contact_id": contact_id,
            "first_name": self.random.choice(self.first_names),
            "last_name": self.random.choice(self.last_names),
            "title": f"Title {self.random.randrange(60)}",
            **self.job(),
        }

    def changed(self, person: dict, **overrides) -> dict:
        perturbations = [
            {"last_name": person["last_name"][:-1]},
            {"first_name": person["first_name"][0] + "."},
            {"emails": f"{self.word()}@b.example", "phone": None},
            self.job(),
        ]
        return {**person, **self.random.choice(perturbations), **overrides}
