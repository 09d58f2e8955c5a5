"""Models trained on the extracted series. Training uses all rows; only small aggregates are collected."""
