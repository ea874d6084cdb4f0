"""Map weather sites to zones by role.

The optional `site_links` table (zone, role, site) is pivoted into one `site_ROLE` column per role and joined to the
zones. Downstream steps discover roles from the schema, so a new role reaches the training table, the models and the
forecast without code changes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from voltframe.columns import LOCAL_ROLE
from voltframe.operators.joins import value_for_role
from voltframe.operators.rollups import aggregate

SITE_LINKS_TABLE = "site_links"
SITE_LINKS_SCHEMA = "zone string, role string, site string"
# Each role adds three columns to the training table.
MAX_ROLES = 200

_ROLE_NAME_PATTERN = re.compile("[a-z0-9_]+")


def with_site_links(zones: DataFrame, links: DataFrame) -> DataFrame:
    """Add one column to the zones for each role in the links, null where a zone has no site for that role.

    A link overrides the zone's existing site for its role. Links with nulls, links to unknown zones and duplicate links
    are ignored. Raises ValueError if a role can't be used in a column name, or if a zone has multiple sites for the
    same role.
    """
    non_null_links = links.dropna(subset=["zone", "role", "site"])
    links = aggregate(
        non_null_links, ["zone", "role"], "min(site) AS site", "max(site) AS last_site"
    )
    role_summary = aggregate(
        links, ["role"], "min(IF(site = last_site, NULL, zone)) AS ambiguous"
    ).take(MAX_ROLES + 1)
    if len(role_summary) > MAX_ROLES:
        raise ValueError(f"the site links have more than {MAX_ROLES} roles")
    for role, ambiguous_zone in role_summary:
        if role == LOCAL_ROLE or not _ROLE_NAME_PATTERN.fullmatch(role):
            raise ValueError(
                f"a role consists of a to z, digits and underscores, and isn't {LOCAL_ROLE!r}: {role!r}"
            )
        if ambiguous_zone is not None:
            raise ValueError(
                f"zone {ambiguous_zone!r} has more than one site for the role {role!r}"
            )
    role_columns = {role: f"site_{role}" for role, _ in sorted(role_summary)}
    if not role_columns:
        return zones
    pivoted = aggregate(
        links,
        ["zone"],
        *(
            f"max({value_for_role(role, 'site')}) AS _{name}"
            for role, name in role_columns.items()
        ),
    )
    site_exprs = {
        name: f"coalesce(_{name}, {name if name in zones.columns else 'NULL'})"
        for name in role_columns.values()
    }
    column_exprs = {name: name for name in zones.columns} | site_exprs
    return zones.join(pivoted, "zone", "left").selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
