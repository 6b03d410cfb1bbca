"""Registry of streaming jobs, keyed by CLI name."""

from tillscope.streaming.histogram import LiveSpendingHistogram
from tillscope.streaming.job import StreamJob
from tillscope.streaming.matches import ReviewPurchaseMatches
from tillscope.streaming.metrics import LiveMetrics
from tillscope.streaming.purchases import HourlyRevenue, PurchaseFileIngest
from tillscope.streaming.reviews import ReviewClassifier, SentimentTrend
from tillscope.streaming.sessions import ShoppingSessions

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "review-classifier": ReviewClassifier,
    "sentiment-trend": SentimentTrend,
    "purchase-file-ingest": PurchaseFileIngest,
    "hourly-revenue": HourlyRevenue,
    "behaviour-metrics": LiveMetrics,
    "spending-histogram": LiveSpendingHistogram,
    "shopping-sessions": ShoppingSessions,
    "review-purchase-match": ReviewPurchaseMatches,
}
