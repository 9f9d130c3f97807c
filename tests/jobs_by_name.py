"""Find a job function of the library by its name."""

from __future__ import annotations

import importlib

MODULES = [
    "souklake.jobs.daily",
    "souklake.jobs.ingest",
    "souklake.jobs.catalog",
    "souklake.jobs.catalog_history",
    "souklake.jobs.sales",
    "souklake.jobs.customers",
    "souklake.jobs.erasure",
    "souklake.jobs.baskets",
    "souklake.jobs.models",
    "souklake.jobs.raw_sources",
    "souklake.streaming.orders",
    "souklake.streaming.catalog",
    "souklake.streaming.objects",
    "souklake.streaming.landing",
]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)
