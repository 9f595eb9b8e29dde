"""Region of a shop from its free-text province name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import unicode_trim

# Province names per region, exactly as the chain's back office matches them (NFC text).
# Names outside these lists, such as Hải Dương, Bình Phước or Đồng Tháp, give 'khac'.
NORTH_PROVINCES = (
    "Hà Nội", "Hải Phòng", "Quảng Ninh", "Bắc Ninh", "Hưng Yên", "Vĩnh Phúc", "Nam Định",
    "Thái Bình", "Hà Nam", "Ninh Bình", "Phú Thọ", "Thái Nguyên", "Bắc Giang", "Tuyên Quang",
    "Cao Bằng", "Lạng Sơn", "Bắc Kạn", "Hà Giang", "Lào Cai", "Yên Bái", "Sơn La", "Hòa Bình",
    "Điện Biên", "Lai Châu",
)
CENTRAL_PROVINCES = (
    "Thanh Hóa", "Nghệ An", "Hà Tĩnh", "Quảng Bình", "Quảng Trị", "Thừa Thiên Huế", "Đà Nẵng",
    "Quảng Nam", "Quảng Ngãi", "Bình Định", "Phú Yên", "Khánh Hòa", "Ninh Thuận", "Bình Thuận",
    "Kon Tum", "Gia Lai", "Đắk Lắk", "Đắk Nông", "Lâm Đồng",
)
SOUTH_PROVINCES = (
    "Hồ Chí Minh", "Cần Thơ", "Bình Dương", "Đồng Nai", "Tây Ninh", "Bà Rịa - Vũng Tàu",
    "Long An", "Tiền Giang", "Bến Tre", "Vĩnh Long", "Trà Vinh", "Hậu Giang", "An Giang",
    "Kiên Giang", "Sóc Trăng", "Bạc Liêu", "Cà Mau",
)

# One leading administrative prefix, any letter case, then white space; only at the start.
PROVINCE_PREFIX = r"(?iuU)^(Tỉnh|Thành phố|TP)\s*"


def clean_province(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return unicode_trim(F.regexp_replace(c, PROVINCE_PREFIX, ""))


def classify_region(col: Column | str,
                    north=NORTH_PROVINCES, central=CENTRAL_PROVINCES,
                    south=SOUTH_PROVINCES) -> Column:
    """'bac', 'trung', 'nam' or 'khac' (also for NULL); exact, case-sensitive matching.

    Replacement province lists may be passed in; the default ones are listed above.
    """
    cleaned = clean_province(col)
    return (F.when(cleaned.isin(*north), F.lit("bac"))
            .when(cleaned.isin(*central), F.lit("trung"))
            .when(cleaned.isin(*south), F.lit("nam"))
            .otherwise(F.lit("khac")))
