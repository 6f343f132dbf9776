"""Names and constants shared by the whole package."""

# Topic names the collector routes logs to.
STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"

# Time zone the collectors' local calendar uses (UTC+8, no daylight saving).
COLLECTOR_TZ = "Asia/Shanghai"

# Length of one arrival window of the streaming job, in milliseconds.
BATCH_WINDOW_MS = 5000

# Text fields of a launch ("startup") log, in record order.
LAUNCH_TEXT_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")

# Text and integer fields of an in-app action ("event") log.
EVENT_TEXT_FIELDS = ("mid", "uid", "appid", "area", "os", "type", "evid")
EVENT_INT_FIELDS = ("pgid", "npgid", "itemid")

# Columns after the timestamp that settle ties between launches of equal ts.
LAUNCH_TIE_BREAK = ("uid", "appid", "area", "os", "ch", "type", "vs")

# Columns of the launch detail table, in their fixed order.
DETAIL_COLUMNS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "logdate", "loghour", "ts")

# Key of the detail table and of the seen set.
DETAIL_KEY = ("logdate", "mid")
SEEN_KEY = ("log_date", "mid")
