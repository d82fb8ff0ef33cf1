"""Column expressions shared by the plans: money, dates and RFM scoring."""
