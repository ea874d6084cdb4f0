"""Proxies for electricity demand and weather-driven supply."""

from __future__ import annotations

from voltframe.functions.literals import literal
from voltframe.functions.numbers import clip_lower, clip_upper

# Proxy parameters: the wind speed (m/s) at which turbines reach full output, the radiation (W/m^2) treated as
# full sun, and the temperatures (Celsius) below which demand and heating start to rise.
RATED_WIND_SPEED = 13.0
FULL_SUN_RADIATION = 500.0
DEMAND_BASE_TEMP = 15.0
HEATING_BASE_TEMP = 17.0


def wind_output(speed: str, rated_speed: float = RATED_WIND_SPEED) -> str:
    """Return the fraction of full turbine output: cubic in wind speed, capped at the rated speed."""
    rated_literal = literal(rated_speed)
    return f"pow({clip_upper(speed, rated_literal)} / {rated_literal}, 3)"


def solar_output(radiation: str, full_sun_radiation: float = FULL_SUN_RADIATION) -> str:
    """Return the fraction of full solar output."""
    return f"({radiation} / {literal(full_sun_radiation)})"


def demand_proxy(temperature: str, base_temp: float = DEMAND_BASE_TEMP) -> str:
    """Return the degrees below the base temperature as a proxy for demand. Negative on warm days."""
    return f"({literal(base_temp)} - {temperature})"


def heating_degrees(temperature: str, base_temp: float = HEATING_BASE_TEMP) -> str:
    """Return the degrees below the heating base temperature, or 0 above it."""
    return clip_lower(demand_proxy(temperature, base_temp), "0D")


def squared_frost_degrees(temperature: str) -> str:
    """Return the squared degrees below freezing, since heating demand grows superlinearly in cold weather."""
    return f"pow({clip_upper(temperature, '0D')}, 2)"
