"""Live tables maintained by Structured Streaming.

Each job returns its table once all available input is processed. Results do not depend on
micro-batch boundaries, row order or restarts. No job uses a watermark: time entries can arrive
months late and must still be counted.
"""

from hourbook.streaming.feed import Feed

__all__ = ["Feed"]
