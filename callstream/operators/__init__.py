"""Row, window, watermark, running-aggregate and changelog operators."""
