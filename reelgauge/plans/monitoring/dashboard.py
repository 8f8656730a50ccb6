"""Dashboard configuration: metrics, labels, intervals and thresholds."""

from reelgauge.functions.times import HOUR, MINUTE, SECOND

REFRESH_INTERVAL = 30 * SECOND
PANEL_RANGE = 30 * MINUTE
RATE_WINDOW = 5 * MINUTE
LOOKBACK = 5 * MINUTE
RETENTION = 48 * HOUR
# One and a half scrape intervals: a longer gap means that a scrape was missed.
SCRAPE_GAP_THRESHOLD = 45 * SECOND

CPU_METRIC = "node_cpu_seconds_total"
CPU_LABELS = ("instance", "cpu", "mode")
# The utilisation above which the autoscaler adds pods.
SCALING_TARGET_PCT = 60

MEMORY_METRIC = "container_memory_working_set_bytes"
MEMORY_LABELS = ("namespace", "pod", "container", "instance", "cgroup")
MIB = 2**20
APP_NAMESPACE = "default"
WATCHED_NAMESPACES = ("default", "monitoring", "spark-operator")
# The memory limits with which the application's containers are deployed.
LIMITS_MIB = {"backend": 512, "redis": 256, "frontend": 128, "trainer": 2048}
