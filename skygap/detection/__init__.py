"""Encounter detection: extract positions from trails, pair aircraft and exclude airport traffic."""
