"""The five fraud rules, the alert table they populate, and the published report."""
