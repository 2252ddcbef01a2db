"""The Bronze, Silver and Gold jobs and the daily pipeline that orchestrates them."""
