"""Connected components of the host migration and user-project ownership graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.operators.components import to_bidirectional_edges, connected_components
from tracekiln.operators.ordered import with_group_totals
from tracekiln.storage.workspace import materialize
from tracekiln.vocabulary import is_tenant


def migration_domains(migrations: DataFrame) -> DataFrame:
    """Group migration source and target hosts into domains, each named by its minimum host name."""
    edges = materialize(migrations.select("from_host", "to_host").distinct())
    degrees = (
        to_bidirectional_edges(edges, "from_host", "to_host")
        .distinct()
        .groupBy("node")
        .count()
    )
    hosts = connected_components(edges, "from_host", "to_host").join(degrees, "node")
    return with_group_totals(
        hosts, ["component"], domain_name=F.min("node"), domain_hosts=F.count("*")
    ).select(
        F.col("node").alias("host"),
        "domain_name",
        "domain_hosts",
        F.col("count").alias("neighbours"),
    )


def ownership_communities(instances: DataFrame) -> DataFrame:
    """Group users and projects that own instances into communities, named by minimum project ID."""

    def make_node(member_type: str) -> Column:
        member_id = F.col(f"{member_type}_id").alias("member_id")
        return F.struct(F.lit(member_type).alias("member_type"), member_id).alias(
            member_type
        )

    tenant_instances = instances.where(is_tenant("user_id") & is_tenant("project_id"))
    pair_counts = tenant_instances.groupBy("user_id", "project_id").count()
    edges = materialize(
        pair_counts.select(make_node("user"), make_node("project"), "count")
    )
    project_sizes = edges.groupBy(F.col("project").alias("node")).agg(
        F.sum("count").alias("owned")
    )
    members = connected_components(edges, "user", "project").join(
        project_sizes, "node", "left"
    )

    is_project = F.col("node.member_type") == "project"
    return with_group_totals(
        members,
        ["component"],
        community=F.min(F.when(is_project, F.col("node.member_id"))),
        users=F.count_if(~is_project),
        projects=F.count_if(is_project),
        instances=F.sum("owned"),
    ).select("node.*", "community", "users", "projects", "instances")
