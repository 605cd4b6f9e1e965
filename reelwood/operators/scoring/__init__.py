"""Score data with model tables to produce predictions, responses, test results and recommendations."""
