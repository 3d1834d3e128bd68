from capshare.cli import main

main()
