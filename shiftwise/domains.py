"""Fixed code lists and thresholds of the staffing domain.

These are the codes and ranges the callout and roster feeds use; they are
stated here once, as plain text, and imported everywhere else.
"""

# Shift names, in the order the generators draw them.
SHIFTS = ("Day", "Evening", "Night")

# Callout reasons, in the order the generators draw them.
REASONS = ("Sick", "Family Emergency", "No-Show", "Vacation", "Training", "PTO")

# Staff needed by one callout: a whole number in this closed range.
NEED_MIN, NEED_MAX = 1, 5

# Share of generated callouts that are filled, in percent.
FILLED_PERCENT = 70

# Value ranges of generated roster hours.
HRS_THIS_YEAR_MIN, HRS_THIS_YEAR_SPAN = 250, 311
AVG_WEEKLY_MIN, AVG_WEEKLY_SPAN = 30, 21

# The named quality rule on the roster: at least this many hours this year.
MINIMUM_HOURS_RULE = "Minimum_Hours_Met"
MINIMUM_HOURS = 260

# Fixed workload benchmarks: the yearly-hours setting (text, as configured) and
# the weekly hours it is compared with.
DEFAULT_YEARLY_HOURS = "400"
WEEKLY_HOURS_BENCHMARK = 40

# Source time zone of live callout clocks.
DEFAULT_ZONE = "US/Mountain"

# Default sizes and seed of the generators.
DEFAULT_SEED = 42
DEFAULT_LIVE_CALLOUTS = 50
DEFAULT_BACKFILL_CALLOUTS = 2000
DEFAULT_STAFF_ROWS = 1000

# Relative rank error of the approximate percentile sketches (1 / accuracy).
PERCENTILE_ACCURACY = 10_000
