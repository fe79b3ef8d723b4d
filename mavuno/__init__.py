"""mavuno: order, margin, product and logistics analytics for a produce distributor, on Spark."""

from mavuno.config import DEFAULT, Config

__all__ = ["Config", "DEFAULT"]
