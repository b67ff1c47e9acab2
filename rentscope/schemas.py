"""Column layouts of the raw and cleaned rental tables.

Raw tables hold every field as text, except the integer ids of the landed
parquet copies.  The lists below name the columns each cleaning rule touches
and the declared type each cleaned column takes.
"""

from __future__ import annotations

# Columns of a raw listings file, in the scraper's order.
LISTINGS_COLUMNS = (
    "id", "listing_url", "scrape_id", "last_scraped", "source", "name", "description",
    "neighborhood_overview", "picture_url", "host_id", "host_url", "host_name", "host_since",
    "host_location", "host_about", "host_response_time", "host_response_rate",
    "host_is_superhost", "host_listings_count", "host_verifications", "neighbourhood_cleansed",
    "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms",
    "bathrooms_text", "bedrooms", "beds", "amenities", "price", "minimum_nights",
    "maximum_nights", "availability_365", "number_of_reviews", "first_review", "last_review",
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "license", "instant_bookable", "calculated_host_listings_count",
    "reviews_per_month",
)

# Columns of a raw calendar file.
CALENDAR_COLUMNS = (
    "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights",
    "maximum_nights",
)

# Columns of a raw reviews file.
REVIEWS_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")

EXPECTED_HEADERS = {
    "listings": LISTINGS_COLUMNS,
    "calendar": CALENDAR_COLUMNS,
    "reviews": REVIEWS_COLUMNS,
}

# Listing fields that go through the free-text cleaner, including the five URL
# columns (which end up empty, hence NULL) and older field names cleaned when
# a file still carries them.
LISTINGS_TEXT_COLUMNS = (
    "name", "description", "neighborhood_overview", "host_name", "host_about",
    "host_response_time", "host_verifications", "neighbourhood_cleansed", "property_type",
    "room_type", "amenities", "license", "listing_url", "picture_url", "host_url",
    "host_thumbnail_url", "host_picture_url", "summary", "space", "notes", "transit",
    "access", "interaction", "house_rules",
)

# Whole-number listing fields (counts and nights).
LISTINGS_INT_COLUMNS = (
    "host_listings_count", "accommodates", "minimum_nights", "maximum_nights", "minimum_minimum_nights",
    "maximum_minimum_nights", "minimum_maximum_nights", "maximum_maximum_nights",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d",
    "availability_eoy", "number_of_reviews_ly", "calculated_host_listings_count",
    "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms",
)

# Fractional listing fields (coordinates, measures, scores, rates).
LISTINGS_DOUBLE_COLUMNS = (
    "latitude", "longitude", "bathrooms", "bedrooms", "beds", "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm", "estimated_occupancy_l365d", "estimated_revenue_l365d",
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "reviews_per_month",
)

# Identifier columns; stored as bigint.
LISTINGS_ID_COLUMNS = ("id", "host_id")
CALENDAR_ID_COLUMNS = ("listing_id",)
REVIEWS_ID_COLUMNS = ("listing_id", "id", "reviewer_id")

PARTITION_COLUMNS = ("city", "snapshot_date")
