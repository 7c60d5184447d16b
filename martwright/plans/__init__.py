"""Business logic shared by jobs, reports and streams, such as payment definitions, valuation and watermarks."""
