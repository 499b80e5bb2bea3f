"""Count scanned and shuffled rows from Spark SQL metrics, including those of eager jobs."""

from tests.support.compare import settings


def count_scanned_rows(spark, table_name, job):
    """Run `job` and return the total number of rows scanned from the table's directory."""

    def is_scan(node):
        return node.name().startswith("Scan") and f"/{table_name}" in node.desc()

    return _sum_metric(spark, job, is_scan, "number of output rows")


def count_shuffled_rows(spark, job):
    """Run `job` and return the total number of shuffle records written."""
    metric = "shuffle records written"
    return _sum_metric(spark, job, lambda node: node.name() == "Exchange", metric)


def _sum_metric(spark, job, node_filter, metric_name):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq):
        return [scala_seq.apply(n) for n in range(scala_seq.size())]

    def get_latest_execution_ids(count):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [execution.executionId() for execution in to_list(executions)]

    baseline_id = max(get_latest_execution_ids(1), default=-1)
    row_counts = {}
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job()
    for execution_id in (
        recent_id
        for recent_id in get_latest_execution_ids(100)
        if recent_id > baseline_id
    ):
        values = status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        values = dict(value.split(" -> ", 1) for value in values if value)
        for node in to_list(status_store.planGraph(execution_id).allNodes()):
            if node_filter(node):
                metrics = {metric.name(): metric for metric in to_list(node.metrics())}
                accumulator_id = str(metrics[metric_name].accumulatorId())
                row_counts[accumulator_id] = int(
                    values.get(accumulator_id, "0").replace(",", "")
                )
    return sum(row_counts.values())
